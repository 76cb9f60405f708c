"""Removal of repeated passages of several lines, wherever they begin and end.

Two lines that follow each other are a pair.  A line goes if an earlier place
holds a pair that it is part of, so exactly those passages of two or more lines
go that occurred before, in whatever text they stand.  The first place of a line
is never removed: no line is lost to the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.columns import let
from barsmith.llm.tables import stored


def chunks(text: Column, removed: Column | None = None) -> Column:
    """What stays of a text without its ``removed`` lines, as ``first`` line, ``lines`` and ``text``.

    ``removed`` holds line numbers in order.  Joined by line ends, the chunks
    are the text again.  Blank lines between removed ones go with them.
    """
    removed = F.array().cast("array<int>") if removed is None else removed

    def cut(lines: Column) -> Column:
        def between(edges: Column) -> Column:
            count = lambda edge, i: F.get(edges, i + 1) - edge - 1
            chunk = lambda edge, i: F.struct((edge + 1).alias("first"), count(edge, i).alias("lines"), F.array_join(F.slice(lines, edge + 2, count(edge, i)), "\n").alias("text"))
            outer = lambda c: (c["first"] == 0) | (c["first"] + c["lines"] == F.size(lines))
            return F.filter(F.transform(F.slice(edges, 1, F.size(edges) - 1), chunk), lambda c: (c["lines"] > 0) & (outer(c) | c["text"].rlike(r"\S")))

        return let(F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines))), between)

    return let(F.split(text, "\n", -1), cut)


def line_pairs(docs: DataFrame) -> DataFrame:
    """``doc_id, line, key``: the first line of each pair, and a digest of both; pairs without a letter or digit are left out."""

    def pair(both: Column, line: Column) -> Column:
        return F.struct(line.alias("line"), F.when(both.rlike(r"[\p{L}\p{N}]"), F.unhex(F.sha2(both, 256))).alias("key"))

    def build(lines: Column) -> Column:
        return F.transform(F.slice(lines, 2, F.size(lines)), lambda below, i: let(F.concat_ws("\n", F.get(lines, i), below), lambda both: pair(both, i)))

    found = docs.where("text is not null").select("doc_id", F.explode(let(F.split("text", "\n", -1), build)).alias("pair"))
    return found.select("doc_id", "pair.line", "pair.key").where("key is not null")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed``, the numbers of all lines in passages that an earlier place holds already.

    Places count by ``doc_id``, then line.  A pair that overlaps its own first
    place stays, or that place would be cut.
    """
    pairs = stored(line_pairs(docs))  # read twice
    first = pairs.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("kept")).where("n > 1").select("key", "kept")
    again = pairs.join(first, "key").where("doc_id != kept.doc_id or line > kept.line + 1")
    lines = again.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    return lines.select("doc_id", F.array_sort(F.array_union("lines", F.transform("lines", lambda i: i + 1))).alias("removed"))


def drop_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``n_removed``, their number.

    Null texts stay null.  A text of which every line is a repeat becomes
    empty.  Ids must be distinct.
    """
    removed = repeated_lines(docs).toDF("_doc_id", "_removed")
    others = [F.col(c) for c in docs.columns if c not in ("text", "n_removed")]
    rest = F.transform(chunks(F.col("text"), F.col("_removed")), lambda c: c["text"])
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    joined = docs.drop("n_removed").join(removed, F.col("doc_id") == F.col("_doc_id"), "left")
    return joined.select(*others, text.alias("text"), F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"))


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return drop_repeated(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
