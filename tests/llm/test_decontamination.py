"""Benchmark passages in documents, against a search for every window."""

import hashlib
import re

from tallyspark.llm.decontamination import contaminated_documents, contamination


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(item)
    found = {}
    for doc, text in docs:
        words, hit, ids = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if (match := windows.get(tuple(words[at:at + size]))) is not None:
                    hit |= set(range(at, at + size))
                    ids |= match
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        found[doc] = (len(words), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(words))
    return found


def result(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def test_made_up_items_of_every_length(spark):
    """Invented texts; items of 1 to 30 words, some repeated, null, blank or inside another."""
    items = [(i, " ".join(f"q{i}x{j}" for j in range(i))) for i in range(1, 31)]
    items += [(7, items[6][1]), (50, None), (51, " ; "), (52, "É Ab"), (53, "x " * 20)]
    docs = [(i, f"Start, {(t or '').upper().replace(' ', '--')}! end {i}") for i, t in items]
    docs = [(100 + n, text) for n, (_, text) in enumerate(docs)]
    docs += [(1, None), (2, ""), (3, "x " * 3000), (4, "é ab"), (5, "É AB"), (6, " ".join(t or "" for _, t in items)),
             (7, " ".join(f"q30x{j}" for j in range(5, 17))), (8, " ".join(f"q30x{j}" for j in range(5, 18)) + " z" * 300)]
    frame = spark.createDataFrame([(i, t, 1, "k") for i, t in docs], "doc_id long, text string, size int, key string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert result(contamination(frame, bench)) == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert result(contamination(docs, none)) == expected([(1, "a b c")], [])
    assert contamination(docs.limit(0), none).collect() == []


def test_given_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert result(contaminated_documents(spark, folder)) == expected(docs, items)
