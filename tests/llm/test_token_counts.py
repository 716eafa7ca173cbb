"""Piece counts against a plain greedy search."""

import os

from tallyspark.llm.token_counts import WORD, PieceCounter, count_tokens, read_pieces


def greedy(word, pieces):
    word, count = (*word.encode(), 256), 0
    while word and word != (256,):
        size = next(n for n in range(len(word), 0, -1) if word[:n] in pieces)
        word, count = word[size:], count + 1
    return count


def test_counts_match_greedy_search(spark, data_root):
    listed = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = {(*piece, *[256] * closes) for piece, closes in listed}
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, listed).collect()}
    for doc, text in docs.collect():
        words = WORD.findall((text or "").lower())
        assert found[doc] == (len(words), sum(greedy(w, pieces) for w in words))


def test_failures_deep_in_the_trie():
    counter = PieceCounter([(p, False) for p in (b"a", b"b", b"c", b"d", b"x", b"abcdx", b"bc", b"cdy")] + [(b"d", True)])
    assert [counter.count(w) for w in ("abcd", "abcdx", "abcx", "q")] == [3, 1, 3, 1]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1)], "doc_id long, text string, n_words int")
    assert {(r.n_words, r.n_tokens) for r in count_tokens(docs, [(b"a", True)]).collect()} == {(0, 0)}
