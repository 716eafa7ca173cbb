"""The learned lexicon, folding and exceptions, on invented texts with mild insults."""

from pyspark.sql import functions as F

from tallyspark.llm.toxicity import Lexicon, document_toxicity, fold, learn_lexicon, toxicity_scores


def test_folding_undoes_disguises():
    assert fold("1D10T") == fold("idiot") == fold("іdіоt") == fold("ídïot") == fold("idi​ot")


def test_total_takes_word_beginnings_outside_exceptions():
    lexicon = Lexicon({fold("clown"): 2.0, fold("trash"): 3.0})
    assert lexicon.total("Clowns! what cl0wn") == 4.0
    assert lexicon.total("the trash can of a clown") == 2.0
    assert lexicon.total("an unclown") == 0.0
    assert Lexicon({}).total("clown") in (0.0,)


def test_learned_from_made_up_labels(spark):
    rows = [(i, f"plain words number{i} and more", i % 3 == 0) for i in range(90)]
    rows = [(i, t + (" such a moron" if bad else " such a friend"), "x", int(bad)) for i, t, bad in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string, toxic int")
    lexicon = learn_lexicon(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert set(lexicon.weights) == {fold("moron")}
    odd = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (2, "M0R0N", "b"), (None, "kind words", None)],
                                "doc_id long, text string, score string")
    found = [(r.doc_id, r.predicted) for r in toxicity_scores(odd, lexicon).collect()]
    assert sorted(found, key=str) == [(1, 0), (1, 0), (2, 1), (None, 0)]


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "moron")], "doc_id long, text string")
    lexicon = learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity_scores(docs, lexicon).first()["predicted"] == 0


def test_held_out_accuracy(spark, data_root):
    found = document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    right, taken, toxic = found.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert right / taken > 0.9 and right / toxic > 0.85
