"""Phrases and scores against counts of all phrases in plain Python."""

import random
import re
from collections import Counter

import pytest

from tallyspark.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, most, least, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(found)
            counts.update((lang, tuple(found[i:i + m])) for m in range(1, most + 1) for i in range(len(found) - m + 1))
    phrases = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    covered = set()
    for (lang, p), a in phrases.items():
        for m in range(2, len(p)):
            covered |= {(lang, p[i:i + m]) for i in range(len(p) - m + 1) if 100 * a >= 50 * counts[lang, p[i:i + m]]}
    out = {}
    for (lang, p), a in phrases.items():
        if (lang, p) not in covered:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), *cuts[k], sizes[lang]))
    return [(lang, i + 1, p.decode(), -a, left, right, n, -score) for lang in sorted(out)
            for i, (score, a, p, left, right, n) in enumerate(sorted(out[lang])[:top])]


def texts(count, seed=2):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "THE", "É", "é", "new", "york", " ", "\x00", "a\x1fb", "日本"] + [f"w{i}" for i in range(60)]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), ("x", "one. two"), ("und", "New York city " * 20)]
    for i in range(count):
        found = [vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "fr", None, "und", ""]),
                     "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for w in found)))
    return rows + [("en", "the new york of the new york of ")] * 30


@pytest.mark.parametrize("group_words", [2_000_000, 900, 40])
@pytest.mark.parametrize("most", [3, 4])
def test_phrases_match_plain_counts(spark, group_words, most):
    rows = texts(400)
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], "lang string, text string, phrase string, n int")
    got = collocations(docs, max_words=most, top=50, group_words=group_words).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == plain(rows, most, 10, 50)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
