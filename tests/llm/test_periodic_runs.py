"""Periodic runs against a search through all periods of every text."""

import hashlib
import random

from tallyspark.llm.periodic_runs import periodic_runs


def plain(text):
    words = (text or "").encode().split()
    runs = {}
    for p in range(len(words), 0, -1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(6, 4 * p):
                runs[i, j + p - i] = p  # shorter periods come later
            i = max(j, i + 1)
    runs = sorted((s, p, n) for (s, n), p in runs.items())
    drop = {i for s, p, n in runs for i in range(s + p, s + n)}
    best = min(runs, key=lambda r: (-r[2] / r[1], r[0], r[1]), default=(None, None, None))
    kept = b" ".join(w for i, w in enumerate(words) if i not in drop)
    return (len(runs), best[0], best[2], best[1], best[1] and 1000 * best[2] // best[1],
            hashlib.sha256("".join(f"{s},{n},{p}\n" for s, p, n in runs).encode()).hexdigest(),
            hashlib.sha256(kept).hexdigest(), kept.decode())


def check(spark, texts):
    docs = spark.createDataFrame([(i // 2 if i % 9 else None, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, period string, key int")
    got = periodic_runs(docs).collect()
    want = [(i // 2 if i % 9 else None, *plain(t)) for i, t in enumerate(texts)]
    assert sorted((tuple(r) for r in got), key=str) == sorted(want, key=str)


def test_runs_match_a_plain_search(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", "a b a b " * 6]
    for n in (20, 60, 300, 900):
        for letters in (1, 2, 3, 40):
            for _ in range(5):
                text = [rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"[:letters]) for _ in range(n)]
                start, period = rng.randrange(n), rng.randint(1, max(1, n // 5))
                for i in range(start + period, min(n, start + period * rng.randint(3, 9))):
                    text[i] = text[i - period]
                texts.append(rng.choice(" \n").join(text))
    fibonacci, other = ["a"], ["a", "b"]
    while len(other) < 1000:
        fibonacci, other = other, other + fibonacci
    thue = ["a"]
    while len(thue) < 2048:
        thue += ["b" if w == "a" else "a" for w in thue]
    texts += [" ".join(other), " ".join(thue), " ".join(thue * 4), "x y z " * 700, "a " * 3000]
    check(spark, texts + texts[-2:] * 2)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
