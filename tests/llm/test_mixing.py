"""Targets by weight with a ceiling, and copies that meet them."""

import pytest

from tallyspark.llm.mixing import mix, mixing_plan, source_rates, with_copies


def targets(sizes):
    """Share out by weight, then again what lies above three times a source's size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        unit = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        above = [s for s in rest if unit * weight[s] > 3 * sizes[s]]
        if not above:
            return {s: full.get(s, unit * weight[s]) for s in names}
        full.update((s, 3 * sizes[s]) for s in above)


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 1, "c": 2, "d": 500, None: 40}, {"a": 5}, {"a": 0, "b": 9, "é": 1}, {None: 3}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in source_rates(rows).collect()}
    assert found == pytest.approx(targets(sizes))


def test_copies_meet_targets_and_repeat(spark):
    rows = [(i, "w " * (i % 7), "s" + str(i % 4) if i % 11 else None, "c") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string").repartition(5)
    plan = with_copies(docs).toPandas()
    for _, part in plan.groupby("source", dropna=False):
        assert (part["copies"] * part["size"]).sum() == pytest.approx(part["target"].iloc[0], rel=0.1)
    assert plan["copies"].between(0, 3).all()
    mixed = mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan["copies"].sum()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (1, "", "a")], "doc_id long, text string, source string")
    assert {r["size"] for r in with_copies(docs).collect()} == {0}
    assert mix(docs.limit(0)).collect() == []


def test_reruns_agree(spark, data_root):
    first, second = (sorted(map(tuple, mixing_plan(spark, f"{data_root}/sf0.001").collect())) for _ in range(2))
    assert first == second
