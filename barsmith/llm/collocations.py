"""Collocations: phrases whose words meet more often than chance has it.

Corpora repeat themselves, so phrases are not counted in the texts.  A parse cuts
each piece of text where the words themselves say so; the same words are cut in
the same way wherever they stand.  The distinct chunks, with the number of times
each occurs, are a dictionary of the corpus, and a phrase counts in a chunk as
often as the chunk occurs.  Neighbouring chunks overlap by one word less than
the longest phrase has, and a phrase belongs to the chunk that owns its first
word, so each occurrence counts once.

Words are counted first, then pairs of frequent words, then longer phrases of
frequent pairs, as no phrase is more frequent than its parts.  A bit table of
fixed size, sent to all tasks, tells most of the others apart before the shuffle.
The counts themselves are exact.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import stored
from barsmith.llm.texts import blocks, mix

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
#: One word in about so many begins a chunk.
EVERY = 31
#: Bits of the table of frequent phrases, as a power of two: 4 MB, however many there are.
TABLE_BITS = 25

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: What stands between words, and what ends a piece.
_KIND = np.zeros(256, np.int8)
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?", *range(10, 14)]] = 2


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and piece of each word; a piece never crosses from one text into the next."""
    kind = _KIND[data]
    inside = np.r_[False, kind == 0, False]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    piece = np.cumsum(np.r_[kind == 2, False] | cut)
    return starts, ends, piece[starts]


def parse(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang, chunk, own, n``: the distinct chunks; phrases that begin in the first ``own`` words belong to them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for block in blocks(batch.column(1)):
                data = _LOWER[block.data]
                starts, ends, piece = _words(data, block.offsets)
                if not len(starts):
                    continue
                sums = np.r_[0, np.cumsum(data, dtype=np.int64)]
                begins = np.r_[True, piece[1:] != piece[:-1]]
                pair = sums[ends[1:]] - sums[starts[:-1]]
                begins[:-1] |= pair % EVERY == 0
                first = np.flatnonzero(begins)
                own = np.diff(np.r_[first, len(starts)])
                last_of_piece = np.searchsorted(piece, piece[first], side="right")
                end = np.minimum(first + own + longest - 1, last_of_piece)
                raw, row = data.tobytes(), np.searchsorted(block.offsets, starts[first], side="right") - 1
                lang = langs.take(pa.array(block.first + row)).to_pylist()
                places = zip(lang, starts[first].tolist(), ends[end - 1].tolist(), own.tolist())
                found = Counter((name, raw[a:b], n) for name, a, b, n in places)
                columns = zip(*found)
                arrays = [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.binary(), pa.int32()))]
                yield pa.RecordBatch.from_arrays([arrays[0], arrays[1].cast(pa.string()), arrays[2], pa.array(list(found.values()), pa.int64())], ["lang", "chunk", "own", "n"])

    chunks = docs.select("lang", "text").mapInArrow(run, "lang string, chunk string, own int, n long")
    return chunks.groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n"))


def _slots(lang: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Place of each phrase in the bit table, from hashes of its language and its words."""
    value = lang
    for word in words:
        value = mix(value * np.uint64(31) + word)
    return (value >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _hashes(names: pa.Array) -> np.ndarray:
    return np.fromiter((zlib.crc32(n.encode()) for n in names.to_pylist()), np.uint64, len(names))


def bit_table(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit for each phrase (``lang, phrase``) of ``size`` words, some shared, in a table of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _hashes(pc.list_flatten(pc.split_pattern(batch.column(1), " "))).reshape(-1, size)
            slots = _slots(_hashes(batch.column(0)), list(words.T))
            yield pa.RecordBatch.from_arrays([pa.array(slots >> 5), pa.array(np.int64(1) << (slots & 31))], ["word", "bits"])

    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    words = phrases.select("lang", "phrase").mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def count_phrases(chunks: DataFrame, sizes: range, parts: np.ndarray | None = None, part: int = 0) -> DataFrame:
    """``lang, phrase, n`` of the phrases of ``sizes`` words; most of those with ``part`` words in a row that ``parts`` lacks are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            lang_hashes = _hashes(langs.dictionary)
            for block in blocks(batch.column(1)):
                starts, ends, _ = _words(block.data, block.offsets)
                # Places alternate between words and what is between them.
                places = np.stack([starts, ends], 1).ravel()
                spans = pa.BinaryArray.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(block.data)])
                encoded = spans.take(pa.array(np.arange(0, len(places) - 1, 2))).dictionary_encode()
                word, words = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.cast(pa.string())
                here = slice(block.first, block.first + block.rows)
                row = np.searchsorted(block.offsets, starts, side="right") - 1
                first = np.searchsorted(row, np.arange(block.rows + 1))
                own, weight = (batch.column(c).to_numpy()[here] for c in (2, 3))
                lang = langs.indices.to_numpy()[here].astype(np.int64)
                able = np.ones(len(word) + 1, bool)
                if parts is not None:
                    hashes, n = _hashes(words)[word], len(word) - part + 1
                    slots = _slots(lang_hashes[lang[row[:n]]], [hashes[k : n + k] for k in range(part)])
                    able[:n] = parts[slots >> 3] >> (slots & 7) & 1
                # A phrase begins among its chunk's own words and ends inside the chunk.
                mine, left = np.arange(len(word)) - first[row] < own[row], first[row + 1] - np.arange(len(word))
                for size in sizes:
                    at = np.flatnonzero(mine & (left >= size))
                    for k in range(size - part + 1 if part else 0):
                        at = at[able[at + k]]
                    if not len(at):
                        break
                    code = lang[row[at]]
                    for k in range(size):
                        code = code * len(words) + word[at + k]
                        if k % 2 or k == size - 1:  # number the distinct ones anew before they outgrow 64 bits
                            _, one, code = np.unique(code, return_index=True, return_inverse=True)
                    phrase = pc.binary_join_element_wise(*(words.take(pa.array(word[at[one] + k])) for k in range(size)), " ")
                    name = langs.dictionary.take(pa.array(lang[row[at[one]]]))
                    total = np.bincount(code, weight[row[at]]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([name, phrase, pa.array(total)], ["lang", "phrase", "n"])

    counted = chunks.select("lang", "chunk", "own", "n").mapInArrow(run, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(chunks: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, size, n``: all phrases of up to ``longest`` words with at least ``least`` occurrences."""

    def often(counted: DataFrame) -> DataFrame:
        size = F.size(F.split("phrase", " ")).alias("size")
        return stored(counted.where(F.col("n") >= least).select("lang", "phrase", size, "n"))

    words = often(count_phrases(chunks, range(1, 2)))
    pairs = often(count_phrases(chunks, range(2, 3), bit_table(words, 1), 1))
    return words.union(pairs).union(often(count_phrases(chunks, range(3, longest + 1), bit_table(pairs, 2), 2)))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(38,0)")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are what stands between blanks, and phrases do not cross punctuation or
    line ends.  ``a`` counts a phrase of two to ``longest`` words.  Cut after some word, its
    parts occur ``l`` and ``r`` times among ``n`` words, and the score is the whole part of
    ``1000 a n / (l r)``, at the cut with the least score (the first of several).  A phrase
    that only ever occurs inside one longer frequent phrase is left out.

    Documents without a language are taken together as ``und``; null texts have
    no words.  Rows that repeat count each time.  Of phrases with equal score the
    more frequent, then the first in order comes first.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    chunks = stored(parse(docs, longest))
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("total"))
    phrases = stored(frequent_phrases(chunks, longest, least))

    longer = phrases.where("size > 2").select("lang", "n", F.split("phrase", " ").alias("words"))
    size = F.size("words")
    inner = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)))
    covered = longer.select("lang", "n", inner.alias("part")).select("lang", "n", F.array_join("part", " ").alias("phrase")).distinct()
    free = phrases.where("size > 1").join(covered, ["lang", "phrase", "n"], "left_anti")

    words = F.split("phrase", " ")
    cuts = free.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.array_join(F.slice(words, 1, F.col("cut")), " "), "right": F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ")})
    lefts = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang")
    scored = scored.withColumn("above", _exact("a") * _exact("total") * 1000).withColumn("below", _exact("l") * _exact("r"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r", "a", "total")).alias("best"))
    columns = ("score", "a", "phrase", "l", "r", "total")
    flat = best.select("lang", "phrase", *(F.col(f"best.{c}") for c in columns if c != "phrase"))
    # A language may have most of the phrases; each part of them passes on its first ones only.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = (F.desc("score"), F.desc("a"), "phrase")
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    first = flat.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= top)
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return first.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The first collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
