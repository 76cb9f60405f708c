"""Benchmark passages in documents, found with an FM-index for each shard of the corpus.

A shard is some megabytes of documents, read as a sequence of word numbers;
words that no test phrase has become separators.  The index of a shard is its
Burrows-Wheeler transform in a wavelet matrix.  Every phrase is searched from
its last word to its first, which costs two rank queries a word however large
the shard is.  Where it occurs is found by stepping back to the next sampled
suffix position.  Overlapping occurrences merge into spans to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tables import stored
from barsmith.llm.texts import Words, blocks, words

WINDOW = 10
#: Every so many positions of the sequence keep their place in the index.
SAMPLED = 8
#: Bytes of test items that one pass over the corpus searches for; more items take more passes.
ITEMS_BYTES = 16 << 20
SHARD_BYTES = 2 << 20


class Phrases:
    """Distinct windows of the test items as rows of word numbers, aligned to the right, and the items of each."""

    def __init__(self, texts: list[str | None], window: int = WINDOW):
        found = Words(*(np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*self._each(texts)))) if texts else None
        hashes = found.hashes.astype(np.uint64) if found else np.zeros(0, np.uint64)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.window = window
        rows, items = [], []
        starts = np.flatnonzero(np.r_[True, found.rows[1:] != found.rows[:-1]]) if len(hashes) else []
        for start, end in zip(starts, np.r_[starts[1:], len(hashes)].astype(int) if len(starts) else []):
            symbols = numbers[start:end] + 1
            if len(symbols) < window:
                symbols = np.r_[np.zeros(window - len(symbols), np.int64), symbols]
            views = np.lib.stride_tricks.sliding_window_view(symbols, window)
            rows.append(views)
            items.append(np.full(len(views), found.rows[start]))
        table = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
        self.rows, which = np.unique(table, axis=0, return_inverse=True)
        order = np.argsort(which := which.ravel(), kind="stable")
        self.items = np.concatenate(items)[order] if items else np.zeros(0, np.int64)
        self.first = np.searchsorted(which[order], np.arange(len(self.rows) + 1))
        self.lengths = (self.rows > 0).sum(axis=1)

    @staticmethod
    def _each(texts: list[str | None]) -> Iterator[Words]:
        for block in blocks(pa.array(texts, pa.string())):
            found = words(block)
            yield found._replace(rows=found.rows + block.first)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; 0 is a separator, each smaller than those after it."""
    n = len(symbols)
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols + n).astype(np.int64)
    order = np.argsort(rank, kind="stable")
    first = np.r_[True, rank[order][1:] != rank[order][:-1]]
    start = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    rank[order] = start  # the first place that a suffix of its kind takes
    step = 1
    while True:
        tied = ~(first & np.r_[first[1:], True])
        if not tied.any():
            return order
        places = np.flatnonzero(tied)
        mine = order[places]
        key = start[places] * (n + 1) + np.where(mine + step < n, rank[np.minimum(mine + step, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[places], key = mine[by], key[by]
        first[places] |= np.r_[True, key[1:] != key[:-1]]
        start = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        rank[order[places]] = start[places]
        step *= 2


class FmIndex:
    """The transform of a sequence in a wavelet matrix, with sampled suffix positions."""

    def __init__(self, symbols: np.ndarray, size: int):
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.levels: list[tuple[np.ndarray, int]] = []
        left = before
        for bit in range(max(int(size).bit_length() - 1, 0), -1, -1):
            ones = (left >> bit) & 1
            count = np.zeros(len(left) + 1, np.int32)
            np.cumsum(ones, out=count[1:])
            self.levels.append((count, len(left) - int(count[-1])))
            left = np.concatenate([left[ones == 0], left[ones == 1]])
        smaller = np.searchsorted(np.sort(symbols), np.arange(size + 1))
        everyone = np.arange(size + 1)
        self.shift = smaller - self._descend(everyone, np.zeros(size + 1, np.int64))
        kept = (order % SAMPLED == 0) | (before == 0)
        self.kept = np.zeros(len(order) + 1, np.int64)
        np.cumsum(kept, out=self.kept[1:])
        self.positions = order[kept]

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        top = len(self.levels) - 1
        for level, (ones, zeros) in enumerate(self.levels):
            count = ones[at]
            at = np.where((symbols >> (top - level)) & 1 == 1, zeros + count, at - count)
        return at

    def back(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """From a boundary among suffixes to that among the same suffixes led by ``symbols``."""
        return self._descend(symbols, at) + self.shift[symbols]

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol before each suffix."""
        out = np.zeros(len(at), np.int64)
        for ones, zeros in self.levels:
            bit = ones[at + 1] - ones[at]
            out = out * 2 + bit
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
        return out

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end suffix of each phrase, a row of symbols with zeros on its left."""
        n, wide = len(phrases), phrases.shape[1]
        low, high = np.zeros(n, np.int64), np.full(n, len(self.kept) - 1, np.int64)
        open_ = np.arange(n)
        for k in range(wide - 1, -1, -1):
            open_ = open_[phrases[open_, k] > 0]
            c = phrases[open_, k]
            low[open_], high[open_] = self.back(c, low[open_]), self.back(c, high[open_])
            open_ = open_[high[open_] > low[open_]]
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back to a sampled one and count the steps."""
        out, open_, steps = np.zeros(len(at), np.int64), np.arange(len(at)), 0
        at = at.copy()
        while len(open_):
            here = at[open_]
            known = self.kept[here + 1] > self.kept[here]
            out[open_[known]] = self.positions[self.kept[here[known]]] + steps
            open_, here = open_[~known], here[~known]
            at[open_] = self.back(self.symbol(here), here)
            steps += 1
        return out


def occurrences(found: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word of every occurrence in a shard, and the number of its phrase."""
    none = np.zeros(0, np.int64)
    if not len(found.hashes) or not len(phrases.rows):
        return none, none
    number = np.searchsorted(phrases.vocabulary, found.hashes)
    number[number == len(phrases.vocabulary)] = 0
    symbols = np.where(phrases.vocabulary[number] == found.hashes, number + 1, 0)
    new_text = np.r_[True, found.rows[1:] != found.rows[:-1]]
    place = np.flatnonzero((symbols > 0) | new_text | np.r_[True, symbols[:-1] > 0])
    # A separator stands before each text, and one for each stretch of other words.
    again = np.repeat(place, 1 + (new_text & (symbols > 0))[place])
    sequence = symbols[again]
    sequence[np.flatnonzero(np.r_[again[1:] == again[:-1], False])] = 0
    sequence, again = np.r_[sequence, 0], np.r_[again, len(symbols)]
    index = FmIndex(sequence, len(phrases.vocabulary))
    low, high = index.search(phrases.rows)
    count = np.maximum(high - low, 0)
    count[phrases.lengths == 0] = 0
    which = np.repeat(np.arange(len(count)), count)
    suffixes = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
    return again[index.locate(suffixes)], which


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document inside any occurrence of ``window`` consecutive words of a test item.

    An item of fewer words is one phrase; items and documents without words
    match nothing.  Returns ``doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated, items, spans``; ``spans`` are merged and count characters of
    the text, end exclusive.  Every row of ``docs`` and of the items counts for
    itself, whatever ids repeat.  The items are searched in blocks of bounded
    size, one pass over ``docs`` for each.
    """
    items = benchmark.selectExpr("cast(item_id as string) as item_id", "cast(text as string) as text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEMS_BYTES
    shape = "doc_id long, n_words long, items array<string>, spans array<struct<start:long,end:long,words:long,first:long>>"

    def search(docs: DataFrame, block: DataFrame) -> DataFrame:
        rows = block.collect()  # of bounded size
        names = np.array([r.item_id for r in rows], dtype=object)
        phrases = Phrases([r.text for r in rows], window)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in blocks(batch.column(1), SHARD_BYTES):
                    found = words(shard)
                    at, which = occurrences(found, phrases)
                    hits = np.zeros(len(found.hashes) + 1, np.int64)
                    np.add.at(hits, at, 1)
                    np.add.at(hits, at + phrases.lengths[which], -1)
                    inside = np.cumsum(hits[:-1]) > 0
                    edge = np.r_[False, found.rows[1:] != found.rows[:-1]] if len(inside) else inside
                    first = np.flatnonzero(inside & (edge | ~np.r_[False, inside[:-1]]))
                    last = np.flatnonzero(inside & np.r_[edge[1:] | ~inside[1:], True]) if len(inside) else first
                    count = phrases.first[which + 1] - phrases.first[which]
                    owner = np.repeat(found.rows[at], count)
                    item = phrases.items[np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(phrases.first[which], count)]
                    out_items = [[] for _ in range(shard.rows)]
                    out_spans = [[] for _ in range(shard.rows)]
                    for row, i in np.unique(np.stack([owner, item], 1), axis=0).tolist():
                        out_items[row].append(names[i])
                    begun = np.searchsorted(found.rows, np.arange(shard.rows))
                    text_start = -1
                    for a, b in zip(first.tolist(), last.tolist()):
                        row = int(found.rows[a])
                        if text_start != shard.offsets[row]:
                            text_start, seen, chars = int(shard.offsets[row]), int(shard.offsets[row]), 0
                        ends = []
                        for byte in (int(found.starts[a]), int(found.ends[b])):
                            chars += int(((shard.data[seen:byte] & 0xC0) != 0x80).sum())
                            seen = byte
                            ends.append(chars)
                        out_spans[row].append({"start": ends[0], "end": ends[1], "words": b - a + 1, "first": a - int(begun[row])})
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(shard.first, shard.rows),
                            pa.array(np.bincount(found.rows, minlength=shard.rows)),
                            pa.array(out_items, pa.list_(pa.string())),
                            pa.array(out_spans, pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "end", "words", "first")]))),
                        ],
                        ["doc_id", "n_words", "items", "spans"],
                    )

        return docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").mapInArrow(run, shape)

    if passes == 1:
        found = search(docs, items)
    else:
        numbered = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")))  # the same numbers in every pass
        rows = numbered.select(F.col("row").alias("doc_id"), "text")
        parts = [search(rows, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)) for k in range(passes)]
        ids = numbered.select("row", F.col("doc_id").cast("long").alias("doc_id"))
        found = _merged(parts).withColumnRenamed("doc_id", "row").join(ids, "row")
    names = F.array_sort("items")
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["words"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        names.alias("items"),
        F.transform("spans", lambda x: F.struct(x["start"], x["end"])).alias("spans"),
    )


def _merged(parts: list[DataFrame]) -> DataFrame:
    """Results of several passes as one: items side by side, spans that overlap or touch as one."""
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    grouped = every.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("items")).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
    )
    merged = """aggregate(spans, cast(array() as array<struct<start:long,end:long,words:long,first:long>>), (done, x) ->
        if(size(done) > 0 and x.first <= done[size(done) - 1].first + done[size(done) - 1].words,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', done[size(done) - 1].start, 'end', greatest(done[size(done) - 1].end, x.end),
               'words', greatest(done[size(done) - 1].words, x.first + x.words - done[size(done) - 1].first), 'first', done[size(done) - 1].first))),
           concat(done, array(x))))"""
    return grouped.withColumn("spans", F.expr(merged))


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
