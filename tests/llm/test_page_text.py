"""Main text of invented pages."""

from tallyspark.llm.page_text import extract_pages, main_text, parse

BODY = "<p>First  part &amp; more<br>of it <a href='/'>here</a>.</p><p>Second part, long enough to count.</p>"


def page(inner, extra=""):
    return (f"<html><head><title>t</title><script>var x='</p>';</script></head><body><nav><a>Menu</a></nav>"
            f"<div class='post-12 body'>{inner}<div class='comments'><p>{'a comment ' * 30}</p></div></div>{extra}"
            "<aside>More</aside><footer>&copy; us</footer></body></html>")


def test_blocks_without_surroundings():
    assert main_text(parse(page(BODY)), None) == "First part & more of it here.\nSecond part, long enough to count."


def test_broken_markup():
    assert main_text(parse("<p>one <b>two<p>three</div> &lt;<!-- x"), None) == "one two\nthree\n<"
    assert main_text(parse("<script>only"), None) == "" == main_text(parse(""), None)


def test_host_agrees_on_path(spark):
    teaser = "<div class='teasers'>" + "<p>Much longer text beside a short article.</p>" * 5 + "</div>"
    rows = [(i, f"https://a.example/{i}", page(BODY * 3)) for i in range(3)]
    rows += [(4, "https://A.example:80/x", page("<p>Short.</p>", teaser)), (5, None, None), (6, "odd", "<p>plain"), (6, "odd", "<p>plain")]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, path string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_pages(pages).collect()}
    assert found[4] == ("Short.", 6) and found[5] == ("", 0) and found[6] == ("plain", 5)
    assert extract_pages(pages.limit(0)).collect() == []


def test_head_without_end_tag():
    start = "<!doctype html><html><head><meta charset=utf-8><title>t</title><script>x</script><link href=a>"
    for body in ("<body><p>Some text.</p>", "<p>Some text.", "Some text."):
        assert main_text(parse(start + body), None) == "Some text."


def test_wrappers_named_after_surroundings():
    text, side = "<p>" + "The text to read. " * 9 + "</p>", "<div class='sidebar-left'><p>Other things.</p></div>"
    for inner in (f"<div class='has-sidebar'><div>{text}</div>{side}</div>", f"<article class='comments-open'>{text}</article>{side}",
                  f"<div class='sidebar'><article>{text}</article>{side}</div>", f"<form id=all><div>{text}</div>{side}</form>"):
        assert main_text(parse(f"<body>{inner}</body>"), None) == ("The text to read. " * 9).strip()
    comments = f"<div class='comment-list'><article class='comment-body'>{text * 3}</article></div>"
    assert main_text(parse(f"<body><article><p>Short one.</p></article><div class=comments>{comments}</div>"), None) == "Short one."


def test_parts_of_an_article_stay_together():
    """Headings, leads and all sections are kept, however long a list or a single section is."""
    items = "".join(f"<li>Item {i} of a long list.</li>" for i in range(30))
    parts = f"<h1>Heading</h1><p>A short lead.</p><ul>{items}</ul><section><p>One.</p></section><section><p>Two.</p></section>"
    text = main_text(parse(f"<body><nav>Menu</nav><article>{parts}</article></body>"), None)
    assert text.startswith("Heading\nA short lead.\nItem 0") and text.endswith("Item 29 of a long list.\nOne.\nTwo.")
    cards = "<div class=part><p>First part.</p></div><div class=part><p>The second part.</p></div>"
    assert main_text(parse(f"<body>{cards}</body>"), ">body>div.part") == "First part.\nThe second part."


def test_nothing_of_an_article_is_lost():
    """Options without end tags before it, formulas in it, and parts named after their subject."""
    parts = ("<p>Where does it stop?</p><div class='search-algorithms'><p>Binary search.</p></div>"
             "<table class='menu-prices'><tr><td>Soup 4</td></tr></table>"
             "<p>So <math><mi>a</mi><mo>=</mo><mn>1</mn><annotation encoding='tex'>a=1</annotation></math>.</p>")
    aside = "<div class='comments-area'><p>I disagree.</p></div><div class='share'><p>Send it.</p></div>"
    start = "<body><datalist id=d><option value=x><option>y</datalist><datalist><option value=x></datalist>"
    text = main_text(parse(f"{start}<article>{parts}{aside}</article>"), None)
    assert text == "Where does it stop?\nBinary search.\nSoup 4\nSo a=1."
