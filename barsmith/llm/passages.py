"""Passages that several documents share, wherever they stand in the text.

Texts that are alike over a stretch have ``LEAST_WORDS`` words in a row in common
there: edits that leave no such run leave less than ``SIMILARITY``, too.  So each
run of that many words is held against an earlier document that has it, and no
link is left out: all documents with the run are linked over the first ones.

Each run has a key, the least hash of the runs of half its length inside, which it
shares with its neighbours.  Neighbours with one key are looked up together.  Inside a
copied passage they are the same everywhere; only where they differ, as at its ends,
their runs are looked up one by one.

Runs at the same distance show how two texts lie against each other.  Held word
against word there, they give the passages that both have, and the links between
these form clusters, of which the first passage stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.components import components
from barsmith.llm.tables import stored
from barsmith.llm.texts import Block, blocks, mix, words

SIMILARITY = 0.8
RUN = 5
#: Least number of words in a row that a passage has in common with its like.
LEAST_WORDS = 18
#: Words before and after the shared runs that are compared, too, as edits may cut them off.
MARGIN = 64


def _run_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash of the run of words from each word on; the last few are incomplete."""
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(RUN, len(hashes))):
        total[: len(hashes) - k] = mix(total[: len(hashes) - k] + hashes[k:] + np.uint64(k + 1))
    return total


def _over(values: np.ndarray, size: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``combine`` over the ``size`` values from each place on, where there are as many; parts may overlap."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = combine(values[:-step], values[step:])
        reach += step
    return values


def long_runs(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, hash and key of all runs of ``size`` words in a block."""
    found, half = words(block), (size + 1) // 2

    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(a * np.uint64(3) + b)

    hashes = _over(found.hashes, size, joined)
    keys = _over(_over(found.hashes, half, joined), size - half + 1, np.minimum)
    rows = found.rows[: len(hashes)]
    whole = np.flatnonzero(rows == found.rows[len(found.rows) - len(hashes) :])
    rows = rows[whole]
    return rows, whole - np.searchsorted(found.rows, rows), hashes[whole], keys[whole]


def run_groups(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, start, key, runs``: all runs of ``size`` words; ``runs`` packs hashes of those that follow each other with one key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, starts, hashes, keys = long_runs(block, size)
                if not len(rows):
                    continue
                new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])])
                ends = (np.r_[new, len(rows)] * 4).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer((hashes >> np.uint64(32)).astype(np.uint32))])
                ids = batch.column(0).take(pa.array(block.first + rows[new]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(starts[new].astype(np.int32)), pa.array(keys[new].view(np.int64)), packed], ["doc_id", "start", "key", "runs"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start int, key long, runs binary")


def single_runs(groups: DataFrame, size: int) -> DataFrame:
    """``doc_id, start, end, run`` of each run of ``size`` words in the groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column(3).to_pylist()
            count = np.array([len(p) // 4 for p in packed], np.int64)
            group = np.repeat(np.arange(len(count)), count)
            starts = batch.column(1).to_numpy()[group] + np.arange(len(group)) - (np.cumsum(count) - count)[group]
            keys = mix(batch.column(2).to_numpy().view(np.uint64))
            runs = mix(np.frombuffer(b"".join(packed), np.uint32) + keys[group])
            columns = [starts.astype(np.int32), (starts + size).astype(np.int32), runs.view(np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(group)), *map(pa.array, columns)], ["doc_id", "start", "end", "run"])

    return groups.select("doc_id", "start", "key", "runs").mapInArrow(run, "doc_id long, start int, end int, run long")


def held_against_first(places: DataFrame) -> DataFrame:
    """``doc_id, kept_doc_id, start, end, shift``: each place of a ``run`` with one in the first document that has it.

    Where words repeat over and over, places are matched in turn, so that they lie at few distances.
    """
    same = Window.partitionBy("run", "doc_id")
    places = places.withColumns({"turn": F.row_number().over(same.orderBy("start")) - 1, "times": F.count("*").over(same)})
    kept = places.groupBy("run").agg(F.min("doc_id").alias("kept_doc_id"), F.min_by("times", "doc_id").alias("kept_times"), F.max("doc_id").alias("last"))
    found = places.join(kept.where("kept_doc_id < last").drop("last"), "run")
    own = found.where("doc_id = kept_doc_id").select("run", "turn", F.col("start").alias("kept_start"))
    pairs = found.where("doc_id != kept_doc_id").withColumn("turn", F.col("turn") % F.col("kept_times")).join(own, ["run", "turn"])
    return pairs.select("doc_id", "kept_doc_id", "start", "end", (F.col("start") - F.col("kept_start")).cast("long").alias("shift"))


def shared_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Stretches of words in which a document has ``least_words`` words in a row from an earlier one.

    Returns ``doc_id, start, end, kept_doc_id, kept_start, kept_end``, in words.
    """
    size = max(least_words, RUN)
    every = run_groups(docs, size).repartition("key")
    repeated = every.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("key")
    met = stored(every.join(repeated, "key").withColumn("run", F.xxhash64("key", "runs")))
    end = (F.col("start") + F.length("runs") / 4 - 1 + size).cast("int")
    together = held_against_first(met.select("doc_id", "start", end.alias("end"), "run"))
    differ = met.groupBy("key").agg(F.min("run").alias("one"), F.max("run").alias("other")).where("one < other").select("key")
    first = F.min("doc_id").over(Window.partitionBy("run"))
    singly = held_against_first(stored(single_runs(met.join(differ, "key").withColumn("first", first).where("doc_id = first"), size)))
    spans = together.union(singly).groupBy("doc_id", "kept_doc_id", "shift").agg(F.min("start").alias("start"), (F.max("end") + MARGIN).cast("long").alias("end"))
    spans = spans.withColumn("start", F.greatest(F.col("start") - MARGIN, F.lit(0), F.col("shift")))
    return spans.select("doc_id", "start", "end", "kept_doc_id", (F.col("start") - F.col("shift")).alias("kept_start"), (F.col("end") - F.col("shift")).alias("kept_end"))


def alike_stretches(x: np.ndarray, y: np.ndarray, least: float, least_words: int) -> list[tuple[int, int, float]]:
    """First word, end and similarity of the stretches in which two texts, held word against word, are alike.

    Stretches of equal runs join over what differs between them as long as the
    whole is still alike, so an edit does not cut a passage, and two passages
    with other text between them stay two.
    """
    n = min(len(x), len(y))
    if n < max(RUN, least_words):
        return []
    equal = np.lib.stride_tricks.sliding_window_view(x[:n] == y[:n], RUN).all(axis=1)
    edges = np.flatnonzero(np.diff(np.r_[False, equal, False].astype(np.int8)))
    if not len(edges):
        return []
    count = np.r_[0, np.cumsum(equal)]

    def similarity(a: int, b: int) -> float:
        if count[b] - count[a] == b - a:
            return 1.0
        u, v = (np.unique(_run_hashes(z[a : b + RUN - 1].astype(np.uint64))[: b - a]) for z in (x, y))
        shared = len(np.intersect1d(u, v, assume_unique=True))
        return shared / (len(u) + len(v) - shared)

    first, last = int(edges[0]), int(edges[-1])
    if last - first + RUN - 1 >= least_words and (whole := similarity(first, last)) >= least:
        return [(first, last + RUN - 1, whole)]
    joined: list[tuple[int, int]] = []
    for a, b in edges.reshape(-1, 2).tolist():
        while joined:
            shared = count[b] - count[joined[-1][0]]
            if shared < least * (2 * (b - joined[-1][0]) - shared):
                break
            a = joined.pop()[0]
        joined.append((a, b))
    found = []
    for a, b in joined:
        if (whole := similarity(a, b)) >= least:
            found.append((a, b + RUN - 1, whole))
        else:  # words that repeat within the stretch made it seem more alike
            found += [(c, d + RUN - 1, 1.0) for c, d in edges.reshape(-1, 2).tolist() if a <= c and d <= b]
    return [f for f in found if f[1] - f[0] >= least_words]


def cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted stretches (``doc_id, start, end``, in words) with packed hashes of their words, and where these stand.

    ``char_start`` is the place of the first word; ``steps`` has, for each word,
    the characters from the end of the last one to it, and its length.
    """
    asked = wanted.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("doc_id", "_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = words(block)
                hashes = (found.hashes >> np.uint64(32)).astype(np.uint32)
                begun = np.searchsorted(found.rows, np.arange(block.rows + 1))
                chars = np.zeros(len(block.data) + 1, np.int64)
                np.cumsum((block.data & 0xC0) != 0x80, out=chars[1:])
                places = np.stack([chars[found.starts], chars[found.ends]], 1).ravel()
                rows = []
                for row, (doc_id, spans) in enumerate(zip(batch.column(0).slice(block.first, block.rows).to_pylist(), batch.column(2).slice(block.first, block.rows).to_pylist())):
                    for span in spans:
                        first, last = begun[row] + span["start"], min(begun[row] + span["end"], begun[row + 1])
                        steps = np.diff(places[2 * first : 2 * last], prepend=places[2 * first])
                        steps = steps.astype(np.uint8 if steps.max() < 256 else np.uint32)
                        rows.append((doc_id, span["start"], span["end"], int(places[2 * first] - chars[block.offsets[row]]), hashes[first:last].tobytes(), steps.tobytes()))
                if rows:
                    kinds = [pa.int64()] * 4 + [pa.binary()] * 2
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "end", "char_start", "words", "steps"])

    joined = docs.join(asked, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "spans")
    return joined.mapInArrow(run, "doc_id long, start long, end long, char_start long, words binary, steps binary")


def _places(char_start: int, steps: bytes, n: int) -> np.ndarray:
    """Start and end of each of ``n`` words, in characters."""
    return char_start + np.cumsum(np.frombuffer(steps, np.uint8 if len(steps) == 2 * n else np.uint32), dtype=np.int64).reshape(-1, 2)


def places(alike: DataFrame) -> DataFrame:
    """``doc_id, start, end, node``: passages that overlap in their document are one node, as copies seldom end at the same word."""
    kept = alike.select("kept_doc_id", "kept_start", "kept_end")
    spans = alike.select("doc_id", "start", "end").union(kept).distinct()
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", F.when(reached.isNull() | (reached <= F.col("start")), F.col("start")))
    return begins.select("doc_id", "start", "end", F.xxhash64("doc_id", F.last("begins", ignorenulls=True).over(order)).alias("node"))


def repeated_passages(docs: DataFrame, least: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages to remove because an earlier document has them.

    Returns ``doc_id, start, end, n_words, kept_doc_id, kept_start, kept_end,
    similarity, cluster_id``; places count characters, end exclusive.
    Documents come in the order of their ids, which must be distinct.  Null
    texts and texts of under ``least_words`` words share nothing, and a
    document is not held against itself.
    """
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    spans = stored(shared_passages(docs, least_words))
    kept_side = spans.select(F.col("kept_doc_id").alias("doc_id"), F.col("kept_start").alias("start"), F.col("kept_end").alias("end"))
    texts = stored(cut_out(docs, spans.select("doc_id", "start", "end").union(kept_side)))
    kept_texts = texts.toDF("kept_doc_id", "kept_start", "kept_end", "kept_char_start", "kept_words", "kept_steps")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "end", "n_words", "kept_doc_id", "kept_start", "kept_end", "similarity"]
        for batch in batches:
            out = []
            for doc_id, at, own, steps, kept_id, kept_at, kept_own, kept_steps in zip(*(c.to_pylist() for c in batch.columns)):
                x, y = np.frombuffer(own, np.uint32), np.frombuffer(kept_own, np.uint32)
                if stretches := alike_stretches(x, y, least, least_words):
                    p, q = _places(at, steps, len(x)), _places(kept_at, kept_steps, len(y))
                    out += [(doc_id, p[a, 0], p[b - 1, 1], b - a, kept_id, q[a, 0], q[b - 1, 1], s) for a, b, s in stretches]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if k == "similarity" else pa.int64()) for c, k in zip(zip(*out), names)], names)

    sides = spans.join(texts, ["doc_id", "start", "end"]).join(kept_texts, ["kept_doc_id", "kept_start", "kept_end"])
    sides = sides.select("doc_id", "char_start", "words", "steps", "kept_doc_id", "kept_char_start", "kept_words", "kept_steps")
    numbers = "doc_id long, start long, end long, n_words long, kept_doc_id long, kept_start long, kept_end long, similarity double"
    alike = stored(sides.mapInArrow(compare, numbers))
    nodes = places(alike)
    kept = nodes.toDF("kept_doc_id", "kept_start", "kept_end", "b")
    linked = stored(alike.join(nodes.withColumnRenamed("node", "a"), ["doc_id", "start", "end"]).join(kept, ["kept_doc_id", "kept_start", "kept_end"]))
    clusters = components(linked.select("a", "b"))
    return linked.join(clusters.toDF("a", "cluster_id"), "a").select(*alike.columns, "cluster_id")


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all documents that an earlier document has."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
