"""Near-duplicate documents by weighted shingles.

A document is its set of runs of five words.  A run counts more if it stands in the
text often, and less if much of the corpus has it, as licence lines do
(TF-IDF).  Links of 0.8 or more in weighted Jaccard similarity join documents into
classes, and none is left out:

* A document that has a near-duplicate shares most of its runs.  A part of each
  document's runs, the first in the order of their hashes, shows which ones may;
  all others are done with.
* Improved consistent weighted sampling draws runs so that two documents draw
  the same one with a probability near their similarity.  Documents that agree
  in a band of draws are compared with one of them, which joins most copies.
* Two documents that are alike have one of their rarest runs in common.  So those
  with a rare run in common that are not in one class yet are compared, too.

The weight of a run is ``(1 + ln tf) * idf``.  ``idf`` is 1 for all runs in at
most one document in twenty and falls from there on.  So only very frequent runs
need a count of their own; there are few of them however large the corpus is,
because a document has only so many runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.components import components
from barsmith.llm.tables import stored
from barsmith.llm.texts import Block, blocks, mix, shingles, words

SIMILARITY = 0.8
BANDS, DRAWS = 8, 4
#: Share of documents from which on a run of words weighs less.
COMMON = 0.05
#: Share of a document's weight, beyond what its near-duplicates may lack, that is looked up to see if it can have any.
EXTRA = 0.1
#: Allows for rounding in sums of weights.
SLACK = 1 - 1e-3
#: Parts into which the rows of a common run are dealt.
PARTS = 4096
#: Documents in a block of the first count, at least, if a task has as many.
COUNTED = 400


def runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, 32-bit hash and count of each distinct run of words, sorted by row and hash."""
    hashes, rows = shingles(words(block))
    keys, counts = np.unique(rows.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32), return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), counts


def common_runs(docs: DataFrame, share: float = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and idf of all runs in more than ``share`` of the documents.

    A run that is this common in the corpus is about as common in some blocks
    of it.  The first pass lists what is at least half as common in a block;
    the second counts the runs that can reach the share.  There are at most
    ``2 / share`` times as many as a document has on average.
    """
    total = docs.count()

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, n = [], 0

        def listed() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(kept), return_counts=True)
            many = counts >= share / 2 * n
            return pa.RecordBatch.from_arrays([pa.array(hashes[many].astype(np.int64)), pa.array(counts[many]), pa.array(np.full(many.sum(), n))], ["hash", "n", "docs"])

        for batch in batches:
            for block in blocks(batch.column(0)):
                kept.append(runs(block)[1])
                n += block.rows
                if n >= COUNTED:
                    yield listed()
                    kept, n = [], 0
        if n:
            yield listed()

    listed = docs.select("text").mapInArrow(often, "hash long, n long, docs long").groupBy("hash").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    able = listed.where(F.col("n") + share / 2 * (total - F.col("docs")) >= share * total)
    hashes = np.array(sorted(r.hash for r in able.select("hash").collect()), np.uint32)  # of bounded number
    if not len(hashes):
        return hashes, np.zeros(0, np.float32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(hashes), np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = runs(block)[1]
                at = np.searchsorted(hashes, found)
                at[at == len(hashes)] = 0
                counts += np.bincount(at[hashes[at] == found], minlength=len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["at", "n"])

    counts = np.ones(len(hashes))
    for row in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row.at] = row.n
    idf = np.minimum(np.log1p(total / counts) / np.log1p(1 / share), 1).astype(np.float32)
    return hashes[idf < 1], idf[idf < 1]


def weights(hashes: np.ndarray, counts: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    out = 1 + np.log(counts.astype(np.float32))
    if len(common[0]):
        at = np.searchsorted(common[0], hashes)
        at[at == len(common[0])] = 0
        out *= np.where(common[0][at] == hashes, common[1][at], np.float32(1))
    return out


def is_common(hashes: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return np.isin(hashes, common[0])


def able_texts(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], least: float) -> DataFrame:
    """``text_hash`` of all texts that can be alike to a different one.

    Of each text, the runs with the least hashes are looked up, until what is
    left weighs under ``least - EXTRA`` of the whole.  Of two texts that are alike,
    the one whose hashes end first shares ``EXTRA`` of its weight among these.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, rows = shingles(words(block))
                keys, counts = np.unique(rows.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16), return_counts=True)
                if not len(keys):
                    continue
                rows, short = (keys >> np.uint64(48)).astype(np.int64), (keys >> np.uint64(16)).astype(np.uint32)
                weight = weights(short, counts, common).astype(np.float64)
                total, sums = np.bincount(rows, weight), np.cumsum(weight) - weight
                first = np.searchsorted(rows, rows)
                taken = np.flatnonzero(sums - sums[first] <= (1 - least + EXTRA) / SLACK * total[rows])
                rows = rows[taken]
                texts = batch.column(0).take(pa.array(block.first + rows))
                part = np.where(is_common(short[taken], common), rows % PARTS, -1).astype(np.int16)
                hashes = (keys[taken] & np.uint64((1 << 48) - 1)).view(np.int64)
                share = (weight[taken] / total[rows]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), texts, pa.array(part), pa.array(share)], ["hash", "text_hash", "part", "share"])

    each = docs.select(F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, "hash long, text_hash long, part short, share float")
    same = Window.partitionBy("hash", "part")
    met = each.withColumns({"least": F.min("text_hash").over(same), "most": F.max("text_hash").over(same)}).where("part >= 0 or least < most")
    return met.groupBy("text_hash").agg(F.sum("share").alias("share")).where(F.col("share") >= EXTRA * least * SLACK).select("text_hash")


class Sampler:
    """Improved consistent weighted sampling with one table of random values for all draws.

    A draw takes the run with the least ``ln a = ln c - r (t - b) - r``, where
    ``t = floor(ln w / r + b)``; ``r`` and ``c`` are Gamma(2, 1) and ``b`` is
    uniform, looked up by a hash of the run and the draw.  The drawn run stands
    for the sample; its ``t`` adds next to nothing and is left out.
    """

    def __init__(self, draws: int):
        rng = np.random.default_rng(20)
        self.r, self.b = rng.gamma(2, size=1 << 16).astype(np.float32), rng.random(1 << 16, np.float32)
        self.c = np.log(rng.gamma(2, size=1 << 16)).astype(np.float32)
        self.factors = rng.integers(1 << 30, size=draws, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.plain = self._order(np.arange(1 << 16), np.float32(0))

    def _order(self, at: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
        """``ln a`` as the upper half of a number that sorts in the same way."""
        r, b = self.r[at], self.b[at]
        a = self.c[at] - r * (np.floor(log_weight / r + b) - b) - r
        bits = a.astype(np.float32).view(np.uint32)
        return np.where(bits >> 31 == 1, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)

    def draw(self, hashes: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The runs drawn for each document, whose runs begin at ``starts``; a row for each draw."""
        other = np.flatnonzero(weight != 1)
        log_weight, wide = np.log(weight[other]), hashes.astype(np.uint64)
        out = np.empty((len(self.factors), len(starts)), np.uint64)
        for k, factor in enumerate(self.factors):
            at = (hashes * factor) >> np.uint32(16)
            order = self.plain[at]
            order[other] = self._order(at[other], log_weight)
            out[k] = np.minimum.reduceat(order | wide, starts) & np.uint64(0xFFFFFFFF)
        return out


def signatures(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], bands: int, draws: int) -> DataFrame:
    """``doc_id`` and ``keys``, a number for each band; texts without words have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(bands * draws)
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, hashes, counts = runs(block)
                if not len(rows):
                    continue
                starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
                drawn = sampler.draw(hashes, weights(hashes, counts, common), starts).reshape(bands, draws, -1)
                keys = np.zeros((bands, len(starts)), np.uint64) + np.arange(bands, dtype=np.uint64)[:, None]
                for k in range(draws):
                    keys = mix(keys * np.uint64(31) + drawn[:, k])
                ids = batch.column(0).take(pa.array(block.first + rows[starts]))
                flat = pa.array(np.ascontiguousarray(keys.T).view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, bands, dtype=np.int32), flat)], ["doc_id", "keys"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, keys array<long>")


def profiles(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id``, ``runs``, the sorted hashes of all its runs, packed, and ``weight``, the sum of their weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, hashes, counts = runs(block)
                weight = np.bincount(rows, weights(hashes, counts, common), minlength=block.rows)
                rows, hashes = np.repeat(rows, counts), np.repeat(hashes, counts)
                ends = np.searchsorted(rows, np.arange(block.rows + 1)) * 4
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), block.rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(hashes)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), data.cast(pa.binary()), pa.array(weight)], ["doc_id", "runs", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, runs binary, weight double")


def rarest_runs(profile: DataFrame, common: tuple[np.ndarray, np.ndarray], least: float) -> DataFrame:
    """``key, doc_id, weight, shared, rest``: the runs of which documents that are alike have one in common.

    ``shared`` is the weight of all runs of the document that others have, and
    ``rest`` that of the run and those that are more frequent.  Two documents
    share no more than the lesser ``rest`` at the rarest run that both have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, packed in zip(batch.column(0), batch.column(1)):
                hashes, counts = np.unique(np.frombuffer(packed.as_buffer(), np.uint32), return_counts=True)
                ids = np.full(len(hashes), doc_id.as_py(), np.int64)
                part = np.where(is_common(hashes, common), ids % PARTS, -1).astype(np.int16)
                columns = [hashes.view(np.int32), ids, part, weights(hashes, counts, common)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["key", "doc_id", "part", "own"])

    each = profile.select("doc_id", "runs").mapInArrow(run, "key int, doc_id long, part short, own float")
    n = F.when(F.col("part") < 0, F.count("*").over(Window.partitionBy("key", "part"))).otherwise(1 << 40)
    of_one = Window.partitionBy("doc_id")
    frequent_first = of_one.orderBy(F.desc("n"), F.desc("key")).rowsBetween(Window.unboundedPreceding, 0)
    met = each.withColumn("n", n).where("n > 1")
    summed = met.select("key", "doc_id", F.sum("own").over(frequent_first).alias("rest"), F.sum("own").over(of_one).alias("shared"))
    weighed = summed.join(profile.select("doc_id", "weight"), "doc_id").where(F.col("rest") >= least * SLACK * F.col("weight"))
    return weighed.select("key", "doc_id", *[F.col(c).cast("float") for c in ("weight", "shared", "rest")])


def can_be_alike(a: Column, b: Column, shared: Column, least: float) -> Column:
    """Whether documents of the weights ``a`` and ``b`` that share no more than ``shared`` can be alike."""
    return shared >= least * SLACK * (a + b - shared)


def similarity(a: bytes, b: bytes, common: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two profiles."""
    (x, m), (y, n) = (np.unique(np.frombuffer(p, np.uint32), return_counts=True) for p in (a, b))
    u, v = weights(x, m, common), weights(y, n, common)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = float(np.minimum(u[i], v[j]).sum())
    return shared / max(float(u.sum() + v.sum()) - shared, 1e-9)


def alike(pairs: DataFrame, profile: DataFrame, common: tuple[np.ndarray, np.ndarray], least: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose weighted Jaccard similarity is ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similarity(x.as_buffer(), y.as_buffer(), common) >= least for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = profile.select(F.col("doc_id").alias("a"), F.col("runs").alias("runs_a"))
    second = profile.select(F.col("doc_id").alias("b"), F.col("runs").alias("runs_b"))
    both = pairs.join(second.hint("merge"), "b").join(first.hint("merge"), "a")
    return both.select("a", "b", "runs_a", "runs_b").mapInArrow(run, "a long, b long")


def connect(banded: DataFrame, profile: DataFrame, common: tuple[np.ndarray, np.ndarray], least: float) -> DataFrame:
    """``node, component`` of the documents that links join; ``banded`` has the ``key`` of each band of a ``doc_id``.

    In each band's bucket, one document is compared with all others: the one that
    has the least of its own, as the source of many copies is.  Then documents with
    a rare run in common are compared, if they are in different components and
    the runs that both can have suffice.  In a bucket, the component of most
    copies is not held against itself.
    """
    rare = stored(rarest_runs(profile, common, least))
    order = F.struct(F.round(F.col("shared") / F.col("weight"), 3), F.xxhash64("doc_id"))
    buckets = banded.join(rare.select("doc_id", "weight", "shared").distinct(), "doc_id")
    row = F.struct("doc_id", "weight", "shared")
    leaders = buckets.groupBy("key").agg(F.max_by(row, order).alias("one"), F.count("*").alias("n")).where("n > 1").select("key", "one")
    met = buckets.join(leaders, "key").where(F.col("doc_id") != F.col("one.doc_id"))
    met = met.where(can_be_alike(F.col("weight"), F.col("one.weight"), F.least("shared", "one.shared"), least))
    compared = stored(met.select(F.least("doc_id", "one.doc_id").alias("a"), F.greatest("doc_id", "one.doc_id").alias("b")).distinct())
    found = stored(alike(compared, profile, common, least))

    named = rare.join(components(found).toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    ends = named.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.max_by("component", order).alias("main"))
    open_ = stored(named.join(ends.where("first < last").select("key", "main"), "key").drop("shared"))
    others = open_.where("component != main").toDF(*[c if c == "key" else f"{c}_2" for c in open_.columns])
    pairs = open_.join(others, "key").where("component != component_2")
    pairs = pairs.where(can_be_alike(F.col("weight"), F.col("weight_2"), F.least("rest", "rest_2"), least))
    pairs = pairs.select(F.least("doc_id", "doc_id_2").alias("a"), F.greatest("doc_id", "doc_id_2").alias("b")).distinct()
    missed = stored(alike(stored(pairs.join(compared, ["a", "b"], "left_anti")), profile, common, least))
    return components(found.union(missed))


def classes(docs: DataFrame, least: float = SIMILARITY, bands: int = BANDS, draws: int = DRAWS) -> DataFrame:
    """``doc_id, class_id, text_id, kept`` for every document.

    ``class_id`` is the least id of the documents that similarities of
    ``least`` or more connect, ``text_id`` the least one with the very same
    text, and ``kept`` marks the document that stands for its class.  A null
    text is a class of its own; texts without words are alike only if equal.
    Ids must be distinct.
    """
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    same = F.coalesce(F.sha2("text", 256), F.col("doc_id").cast("string"))
    digests = docs.select("doc_id", same.alias("digest"), F.xxhash64("text").alias("text_hash"))
    texts = digests.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    members = stored(digests.join(texts, "digest").select("doc_id", "text_id", "text_hash"))

    common = common_runs(docs)
    able = stored(members.where("doc_id = text_id").join(able_texts(docs, common, least), "text_hash", "left_semi").select("doc_id").distinct())
    docs = stored(docs.join(able, "doc_id", "left_semi"))
    banded = signatures(docs, common, bands, draws).select("doc_id", F.explode("keys").alias("key"))
    profile = stored(profiles(docs, common))
    named = connect(banded, profile, common, least).toDF("text_id", "component")
    class_id = F.coalesce("component", "text_id")
    return members.join(named, "text_id", "left").select("doc_id", class_id.alias("class_id"), "text_id", (F.col("doc_id") == class_id).alias("kept"))


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return classes(spark.read.parquet(f"{root}/documents.parquet"))
