"""Address verdicts against a plain search through all rules."""

import random

from tallyspark.llm.url_rules import judge_urls, page_verdicts

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string, rule string, host string"


def plain(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.index(c) for c in "/?#" if c in rest] + [len(rest)])
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(h.count("."), len(p), v, h + p) for h, p, v in rules
            if h and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, default, None))
    return host, path, best[3], best[2]


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i // 2, u, "x", "y") for i, u in enumerate(urls)], PAGES)
    rows = judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()
    return sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in rows)


def test_nested_rules_match_a_plain_search(spark):
    rng = random.Random(5)
    hosts = ["net", "a.net", "b.a.net", "ab.net", "com", "a.com", "x.y.z.a.com"]
    paths = ["/", "/a", "/a/", "/a/b", "/ab", "/é", "/a/é/", ""]
    rules = list({(rng.choice(hosts), rng.choice(paths)): None for _ in range(25)})
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in rules]
    urls = [f"{s}://{rng.choice(['', 'www.', 'a.', 'B.'])}{rng.choice(hosts)}{rng.choice(paths)}"
            f"{rng.choice(['', 'x/y', '?q=/a/', '#/a', '/../'])}" for s in ("http", "HTTPS") for _ in range(400)]
    urls += [None, "", "no scheme", "http://", "http:///a", "://net/", "http://net", "http://net.", "http://.net/a",
             "http://net:80/", "http://a.b://c.net/", "x\n://a.\nnet/a\nb"] + urls[:5]
    want = sorted((i // 2, h, p, r or "", v) for i, u in enumerate(urls) for h, p, r, v in [plain(u, rules)])
    assert judged(spark, urls, rules) == want


def test_missing_rules_and_pages(spark):
    odd = [(None, "/", "block"), ("", "/", "block"), ("net", None, "block")]
    assert judged(spark, ["http://a.net/x"], odd) == [(0, "a.net", "/x", "", "allow")]
    assert judged(spark, [], [("net", "/", "block")]) == []
    both = [("NET", "/", "allow"), ("net", "/", "block")]
    assert judged(spark, ["http://a.net/x"], both) == [(0, "a.net", "/x", "net/", "block")]


def test_every_page_is_judged(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("page_id", "url").collect()
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]
    want = sorted((p.page_id, r or "", v) for p in pages for _, _, r, v in [plain(p.url, rules)])
    got = page_verdicts(spark, f"{data_root}/sf0.01").collect()
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in got) == want
    assert len({w[1] for w in want}) == 5
