"""Language prediction on held-out documents and odd rows."""

import pyarrow as pa
from pyspark.sql import functions as F

from tallyspark.llm.language import document_languages, fit_languages, learn_languages, predict_languages


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_odd_rows_and_rejection(spark):
    texts = ["the cat and the dog", "der Hund und die Katze"] * 20
    model = fit_languages(texts, ["en", "de"] * 20)
    assert model.chances(pa.array(["the dog"])).argmax() == 1
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (2, "12 !?", "x"), (3, "the dog", None)],
                                 "doc_id long, text string, score string")
    assert sorted(r.lang_pred for r in predict_languages(docs, model).collect()) == ["en", "und", "und", "und"]
    assert {r.lang_pred for r in predict_languages(docs, model, reject=1.1).collect()} == {"und"}
    none = docs.withColumn("lang", F.lit(None).cast("string"))
    assert learn_languages(none) is None
    assert {r.lang_pred for r in predict_languages(docs, None).collect()} == {"und"}


def test_rare_language_is_learned(spark):
    """Invented texts: 3 of 2,000 are German, and 40 are learned from."""
    rows = [(i, "der Hund und die Katze" if i % 700 == 5 else "the cat and the dog") for i in range(2000)]
    docs = spark.createDataFrame([(i, t, "de" if t[0] == "d" else "en") for i, t in rows], "doc_id long, text string, lang string")
    assert learn_languages(docs, sample=40).languages == ["de", "en"]
