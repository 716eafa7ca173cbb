"""Numbers of word pieces by greedy longest match, counted in linear time.

The vocabulary forms a trie.  Where a word leaves the trie, a failure link leads to
the place that the rest of the match would have reached, and says how many pieces
end on the way, so no piece is built and no character is read twice.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.llm.common import slices

#: Words are contractions, runs of letters, single digits and runs of signs.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Counts of words that a worker remembers before it starts afresh.
REMEMBERED = 300_000


class PieceCounter:
    """Counts the pieces of words; ``pieces`` are byte strings, and whether each ends a word.

    Where the longest match leaves nothing but the end of the word, its last
    piece may be one that does not end words.
    """

    def __init__(self, pieces: Iterable[tuple[bytes, bool]], end: int = 256):
        self.end, self.next, self.known = end, [{}], {}
        is_piece = [False]
        for piece, closes in [(b"", True), *pieces]:
            node = 0
            for symbol in [*piece, *[end] * closes]:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    is_piece.append(False)
                node = self.next[node][symbol]
            is_piece[node] = True
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            above = queue.popleft()
            for symbol, node in self.next[above].items():
                queue.append(node)
                if is_piece[node]:  # the longest match so far ends here
                    self.fail[node], self.popped[node] = 0, int(above != 0 or symbol != end)
                    continue
                back, count = self.fail[above], self.popped[above]
                while back >= 0 and symbol not in self.next[back]:
                    count += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[node], self.popped[node] = self.next[back][symbol], count

    def count(self, word: str) -> int:
        """Pieces of one word; 1 if the vocabulary cannot spell it."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[word] = self._count(word.encode())
        return found

    def _count(self, word: bytes) -> int:
        node = count = 0
        for symbol in (*word, self.end):
            while symbol not in self.next[node]:
                count += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][symbol]
        while node:
            count += self.popped[node]
            node = self.fail[node]
            if node < 0:
                return 1
        return count


def read_pieces(path: str) -> list[tuple[bytes, bool]]:
    """Pieces of a vocabulary file whose word-final entries end in ``</w>``, and whether each is one.

    Such files write each byte as a printable character: printable Latin-1
    stands for itself, the other bytes for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return [(bytes(byte[c] for c in entry.removesuffix("</w>")), entry.endswith("</w>")) for entry in vocabulary
            if all(c in byte for c in entry.removesuffix("</w>"))]


def count_tokens(docs: DataFrame, pieces: list[tuple[bytes, bool]]) -> DataFrame:
    """``doc_id, n_words, n_tokens``: words of each text in lower case, and their pieces; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = PieceCounter(pieces).count
        for batch in slices(batches):
            words = [WORD.findall(normalize("NFC", text or "").lower()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, words), pa.int64()),
                 pa.array([sum(map(one, w)) for w in words], pa.int64())], ["doc_id", "n_words", "n_tokens"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word pieces of every document; the vocabulary lies in ``tokenizer_dir``, by default ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        read_pieces(os.path.join(folder, "word_bpe_49k.json")))
