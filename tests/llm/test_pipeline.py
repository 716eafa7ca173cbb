"""What each stage of the document pipeline keeps, with columns named like those that stages add."""

import random

import pytest

import corpus_pipeline as pipeline

EXTRA = ["score", "predicted", "kept", "rate", "size", "copies", "n_removed", "contaminated"]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          + ", ".join(f"{c} string" for c in EXTRA))


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(words))


@pytest.fixture()
def run(spark, scratch):
    """Run a stage over texts; returns the texts it keeps by document."""
    def call(stage, texts, **tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        docs = spark.createDataFrame([(i, t, "en", "web", size(t), *EXTRA) for i, t in enumerate(texts)], SCHEMA)
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        rows = out.collect()
        assert all([r[c] for c in EXTRA] == EXTRA for r in rows)
        return [(r.doc_id, r.text, r.n_chars) for r in sorted(rows, key=lambda r: r.doc_id)]
    return call


def size(text):
    return None if text is None else len(text)


def whole(texts, *places):
    return [(i, texts[i], size(texts[i])) for i in places]


def test_toxic_documents_go(run):
    texts = [prose(i) + (" vilewordly nastyterm" if i % 4 == 0 else "") for i in range(200)] + [None]
    labels = [(i, int(i % 4 == 0)) for i in range(160)]
    kept = run(pipeline.drop_toxic, texts, labels=(labels, "doc_id long, toxic int"))
    assert kept == whole(texts, *[i for i in range(201) if i % 4 or i == 200])


def test_one_near_copy_stays(run):
    texts = [prose(1), prose(2), prose(1), prose(1) + " more", "", None, ""]
    assert run(pipeline.drop_near_duplicates, texts) == whole(texts, 0, 1, 4, 5, 6)


def test_contaminated_documents_go(run):
    item = prose(5, 20)
    texts = [prose(6), prose(7) + " " + item, item, None]
    assert run(pipeline.drop_contaminated, texts, benchmark=([("b1", item)], "item_id string, text string")) == whole(texts, 0, 3)


def test_later_copies_of_passages_are_cut(run):
    passage = prose(8, 50)
    texts = [f"{prose(9)} {passage} one", f"two {passage} {prose(10)}", passage, "", None]
    kept = run(pipeline.cut_repeated_passages, texts)
    assert kept[0] == whole(texts, 0)[0] and kept[2:] == whole(texts, 3, 4)
    assert kept[1][0] == 1 and passage not in kept[1][1] and kept[1][1].endswith(prose(10)) and kept[1][2] == len(kept[1][1])


def test_a_single_source_is_taken_once(run):
    texts = [prose(i) for i in range(30)]
    assert run(pipeline.mix_sources, texts) == whole(texts, *range(30))
