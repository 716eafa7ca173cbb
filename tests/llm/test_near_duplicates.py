"""Groups of near-copies against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from tallyspark.llm.near_duplicates import bands_for, document_components, near_duplicates


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*[words[i:] for i in range(size)]))


def expected(rows, size, percent):
    sets = {i: shingle_set(text, size) for i, text in rows}
    part = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = {i: low if p == high else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i], part[i] == i) for i in sets}


def result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def made_up_rows():
    """Invented texts: a chain of edits, copies, short, blank, null and repetitive ones."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows, text = [], draw.choices(words, k=120)
    for i in range(40):
        rows.append((100 - i, " ".join(text)))
        text = text[:]
        text[draw.randrange(120)] = draw.choice(words)
    rows += [(200 + i, " ".join(draw.choices(words, k=60))) for i in range(20)]
    rows += [(300, "Same  copy\there"), (301, "same copy here"), (302, "same copy"), (303, "same copy"),
             (304, ""), (305, None), (306, " \n "), (307, "É a b c"), (308, "é a b c"), (309, "x " * 5000)]
    return rows


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_components_match_all_pairs(spark, size, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, size int")
    assert result(near_duplicates(docs, size, percent)) == expected(rows, size, percent)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []


def test_given_documents(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
            .select("doc_id", "text").collect()]
    assert result(document_components(spark, f"{data_root}/sf0.001")) == expected(rows, 3, 85)


def test_bands_reach_the_recall():
    assert (1 - (1 - 0.85 ** 3) ** bands_for(0.85)) ** 2 >= 0.998
