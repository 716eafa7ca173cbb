"""Phrases whose words stand together more often than by chance, from suffix subtrees built group by group."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import HASH_BASE, SpanHashes, mix, slices, staged, text_offsets, words
from tallyspark.session import job_dir

#: What ends a piece of text; no phrase runs over it.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Most prefixes that are followed further than others; their names (8 bytes each) go to all tasks.
LONG_PREFIXES = 1_000_000
#: Parts in which each language's phrases are ranked before the final ranking.
RANK_PARTS = 200


class _Suffixes:
    """The next ``depth`` words from each word of several texts, up to the end of its piece."""

    def __init__(self, batch: pa.RecordBatch, depth: int):
        found = words(batch.column("text"), b" \t" + BREAKS)
        count = len(found.start)
        ends = np.zeros(256, bool)
        ends[list(BREAKS)] = True
        text = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
        piece = np.searchsorted(np.flatnonzero(ends[found.data]), found.start) + text
        separates = ends.copy()
        separates[list(b" \t")] = True
        offsets = np.concatenate(([0], np.cumsum(found.end - found.start)))
        inside = found.data[~separates[found.data]]
        flat = pa.Array.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(offsets), pa.py_buffer(inside)])
        flat = flat.dictionary_encode()
        #: Distinct words; number 0 stands for no word.
        self.words = pa.concat_arrays([pa.array([b""], pa.large_binary()), flat.dictionary])
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = langs.indices.to_numpy()[text].astype(np.int32)
        ids = flat.indices.to_numpy() + 1
        self.columns = [ids]
        for step in range(1, depth):
            after = np.zeros(count, np.int32)
            same = piece[step:] == piece[:-step]
            after[:-step][same] = ids[step:][same]
            self.columns.append(after)
        data, at = text_offsets(self.words)
        self._hashes = SpanHashes(data)(at[:-1], at[1:])

    def prints(self) -> Iterator[np.ndarray]:
        """64-bit names of the first word, the first two words and so on, told apart by language."""
        name = np.array([zlib.crc32(v.encode()) for v in self.langs], np.uint64)[self.lang]
        for ids in self.columns:
            name = mix(name * np.uint64(HASH_BASE) + self._hashes[ids])
            yield name

    def phrases(self, columns: list[np.ndarray]) -> pa.Array:
        spelled = [self.words.take(pa.array(ids)) for ids in columns]
        return pc.binary_join_element_wise(*spelled, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string())


def _is_long(names: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which names are in the sorted array ``long``."""
    if not len(long):
        return np.zeros(len(names), bool)
    return long[np.minimum(np.searchsorted(long, names), len(long) - 1)] == names


def _totals(columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Distinct rows of ``columns`` and how often each occurs (``n``)."""
    table = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
    return {name.replace("count_all", "n"): table.column(name).to_numpy() for name in table.column_names}


def _prefix_counts(docs: DataFrame, depth: int, long: list[np.ndarray]) -> DataFrame:
    """``lang, phrase, name, n`` of all words or, below depth 1, of phrases that extend a long prefix.

    A row without a phrase holds the number of words of the language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _Suffixes(batch, depth)
            names = list(found.prints())
            keep = found.columns[-1] > 0
            for level, listed in enumerate(long):
                keep &= _is_long(names[level], listed)
            keys = {"lang": found.lang} | {f"w{i}": c for i, c in enumerate(found.columns)} | {"name": names[-1]}
            rows = _totals({k: v[keep] for k, v in keys.items()})
            langs = pa.array(found.langs, pa.string())
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(rows["lang"])), found.phrases([rows[f"w{i}"] for i in range(depth)]).cast(pa.string()),
                 pa.array(rows["name"].view(np.int64)), pa.array(rows["n"])], ["lang", "phrase", "name", "n"])
            if depth == 1:
                sums = np.bincount(found.lang, minlength=len(langs))
                none = pa.nulls(len(langs))
                yield pa.RecordBatch.from_arrays([langs, none.cast(pa.string()), none.cast(pa.int64()), pa.array(sums)],
                                                 ["lang", "phrase", "name", "n"])

    rows = docs.mapInArrow(count, "lang string, phrase string, name long, n long")
    return rows.groupBy("lang", "phrase", "name").agg(F.sum("n").alias("n"))


def _leaves(docs: DataFrame, depth: int, long: list[np.ndarray], groups: int) -> DataFrame:
    """Suffixes cut to ``depth`` words and dealt to groups by their shortest prefix that is not long.

    One row holds the distinct suffixes that one slice of texts sends to a
    group: its words, and for each suffix the places of its words among them.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _Suffixes(batch, depth)
            names = list(found.prints())
            size, open_ = np.ones(len(found.lang), np.int8), np.ones(len(found.lang), bool)
            for level, listed in enumerate(long):
                open_ &= _is_long(names[level], listed)
                size += open_
            name = np.choose(size - 1, names)
            keep = np.choose(np.maximum(size, 2) - 1, found.columns) > 0
            keys = {"group": size.astype(np.int64) * groups + (name % np.uint64(groups)).astype(np.int64), "lang": found.lang}
            keys |= {f"w{i}": c for i, c in enumerate(found.columns)}
            rows = _totals({k: v[keep] for k, v in keys.items()})
            order = np.lexsort((rows["w0"], rows["lang"], rows["group"]))
            rows = {k: v[order] for k, v in rows.items()}
            cuts = np.flatnonzero((np.diff(rows["group"]) != 0) | (np.diff(rows["lang"]) != 0)) + 1
            most = 65_535 // depth  # so that two bytes number all words of a row
            cuts = [i for a, b in zip([0, *cuts], [*cuts, len(order)]) for i in range(a, b, most)] + [len(order)]
            for i in range(0, len(cuts) - 1, 200):
                yield packed(found, rows, cuts[i:i + 201])

    def packed(found: _Suffixes, rows: dict[str, np.ndarray], cuts: list[int]) -> pa.RecordBatch:
        parts = list(zip(cuts, cuts[1:]))
        used, places = zip(*(np.unique(np.stack([rows[f"w{i}"][a:b] for i in range(depth)]), return_inverse=True)
                             for a, b in parts))
        ends = np.concatenate(([0], np.cumsum([len(u) for u in used])))
        spelled = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           found.words.take(pa.array(np.concatenate(used))).cast(pa.binary()))
        heads = pa.array(cuts[:-1])
        return pa.RecordBatch.from_arrays(
            [pa.array(found.langs, pa.string()).take(pa.array(rows["lang"]).take(heads)),
             pa.array(rows["group"]).take(heads), pc.binary_join(spelled, b"\n").cast(pa.string()),
             pa.array([p.astype(np.uint16).tobytes() for p in places], pa.binary()),
             pa.array([rows["n"][a:b].astype(np.int64).tobytes() for a, b in parts], pa.binary())],
            ["lang", "tree", "words", "places", "n"])

    return docs.mapInArrow(deal, "lang string, tree long, words string, places binary, n binary")


def _subtree_counts(depth: int, groups: int, least: int):
    """Builds a group's suffix subtree and reads how often each of its phrases occurs."""
    def build(table: pa.Table) -> pa.Table:
        spelled = pc.split_pattern(table.column("words").combine_chunks().cast(pa.large_string()), "\n")
        flat = spelled.flatten().dictionary_encode()
        ids, base = flat.indices.to_numpy(), spelled.offsets.to_numpy() - spelled.offsets.to_numpy()[0]
        columns = np.concatenate([ids[np.frombuffer(p, np.uint16).astype(np.int64) + b].reshape(depth, -1)
                                  for p, b in zip(table.column("places").to_pylist(), base)], axis=1)
        n = np.concatenate([np.frombuffer(c, np.int64) for c in table.column("n").to_pylist()])
        # Leaves in suffix order: all below one inner node of the tree are neighbours.
        order = np.lexsort(columns[::-1])
        columns, n = columns[:, order], n[order]
        blank = pc.index(flat.dictionary, "").as_py()
        rooted = table.column("tree")[0].as_py() // groups
        differ = np.zeros(len(n), bool)
        differ[0] = True
        phrases, totals = [pa.array([], pa.large_string())], [np.zeros(0, np.int64)]
        for size in range(1, depth + 1):
            differ[1:] |= columns[size - 1, 1:] != columns[size - 1, :-1]
            if size < max(2, rooted):
                continue
            nodes = np.flatnonzero(differ)
            total = np.add.reduceat(n, nodes)
            good = (total >= least) & (columns[size - 1, nodes] != blank)
            parts = [flat.dictionary.take(pa.array(columns[i, nodes[good]])) for i in range(size)]
            phrases.append(pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())))
            totals.append(total[good])
        phrases = pa.concat_arrays(phrases).cast(pa.string())
        return pa.table({"lang": pa.repeat(table.column("lang")[0], len(phrases)), "phrase": phrases,
                         "n": np.concatenate(totals)})
    return build


def phrase_counts(docs: DataFrame, folder: str, max_words: int = 3, least: int = 10,
                  group_words: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of all phrases that occur ``least`` times, and ``lang, n`` with all words counted.

    Word prefixes are hashed to groups of about ``group_words`` suffixes.  A
    prefix with more than that is long: its suffixes are dealt by one more word,
    so no group outgrows a task, whatever words are frequent.
    """
    first = staged(_prefix_counts(docs, 1, []).where(F.col("phrase").isNull() | (F.col("n") >= least)), f"{folder}/words")
    sizes = first.where("phrase is null").select("lang", "n")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    budget = max(group_words, total // LONG_PREFIXES)
    groups = total // budget + 1
    known, counts, long = first, [first.where("phrase is not null").select("lang", "phrase", "n")], []
    for size in range(1, max_words):
        if size > 1:
            known = staged(_prefix_counts(docs, size, long).where(F.col("n") > budget), f"{folder}/prefixes-{size}")
            counts.append(known.select("lang", "phrase", "n"))
        names = known.where((F.col("n") > budget) & F.col("phrase").isNotNull()).select("name").toPandas()["name"]
        if not len(names):
            break
        long.append(np.sort(names.to_numpy(np.int64).view(np.uint64)))
    trees = _leaves(docs, max_words, long, groups).groupBy("lang", "tree")
    counts.append(trees.applyInArrow(_subtree_counts(max_words, groups, least), "lang string, phrase string, n long"))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return staged(out, f"{folder}/phrases"), sizes


def _join(words_: str, start: str, size: str) -> str:
    return f"array_join(slice({words_}, {start}, {size}), ' ')"


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, top: int = 2_000, covered: int = 50,
                 group_words: int = 2_000_000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases by how firmly they hold together.

    Words are runs of anything but spaces and tabs within a piece, A-Z in lower
    case; ``. , ; : ! ?`` and line ends part pieces.  A phrase has 2 to
    ``max_words`` words and occurs ``a >= least`` times in its language.  ``l`` and
    ``r`` count its two parts where it is cut so that the score, floor(1,000,000 *
    a * a / (l * r)), is lowest (of equal cuts the first).  ``n`` counts all words of
    the language.  A phrase is left out if a longer one that holds it occurs at
    least ``covered`` % as often.  Equal scores are ranked by ``a``, then by the
    phrase's bytes.  A null language counts as ``und``; null and blank texts have no
    words; repeated rows count again; no documents give no rows.
    """
    folder = job_dir(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, sizes = phrase_counts(docs, folder, max_words, least, group_words)
    found = (counts.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")
             .withColumnRenamed("n", "a"))
    inner = found.where("size(words) > 2").selectExpr("lang", "a", "words", "explode(sequence(2, size(words) - 1)) as m")
    inner = inner.selectExpr("lang", "a", f"explode(transform(sequence(1, size(words) - m + 1), i -> "
                             f"{_join('words', 'i', 'm')})) as phrase")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = found.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    cuts = (alone.selectExpr("lang", "phrase", "a", "words", "explode(sequence(1, size(words) - 1)) as k")
            .selectExpr("lang", "phrase", "a", "k", f"{_join('words', '1', 'k')} as head",
                        f"{_join('words', 'k + 1', 'size(words)')} as tail")
            .join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
            .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]))
    wide = {c: f"cast({c} as decimal(20, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({wide['a']} * {wide['a']})) div ({wide['l']} * {wide['r']})")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score",
                      F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part")))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(
            F.col("rank") <= top)
    return scored.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two and three words in each language of all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
