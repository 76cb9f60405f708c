"""Quality rules: how far a document's characters and words are from its language's usual ones.

For each language, all its documents together give two reference histograms:
shares of character classes, and shares of the most common short words.  A
document is kept if the Jensen-Shannon distance (0 to 1) of each of its own
histograms from the reference stays below a limit.  A short text says little
about its histogram, so each comparison has a least length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.columns import WORD, find_all, let

#: Character classes in the order in which they are taken out of a text; what is left is one more.
CLASSES = {"lower": "[a-z]+", "space": r"\s+", "upper": "[A-Z]+", "mark": "[.,;:!?'\"()-]+", "digit": "[0-9]+", "letter": r"\p{L}+"}
COMMON_WORDS = 40
#: Longest common word, in characters; function words are short.
COMMON_LENGTH = 5
LEAST_CHARS, LEAST_WORDS = 100, 30
CHAR_LIMIT, WORD_LIMIT = 0.25, 0.6


def repeated_words(words: Column, size: int = 3) -> Column:
    """Number of words in runs of ``size`` words that the array holds twice or more.

    The runs are hashed; a hash and its place make one number, so that sorting
    brings equal runs together.  The place takes 24 bits of it, and equality is
    checked on the whole hash.
    """

    def covered(hashes: Column) -> Column:
        packed = F.sort_array(F.transform(hashes, lambda h, i: F.shiftleft(h, 24).bitwiseOR(i.cast("long"))))

        def repeated(places: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                full = F.get(hashes, x.bitwiseAND(0xFFFFFF).cast("int")) == F.get(hashes, y.bitwiseAND(0xFFFFFF).cast("int"))
                return F.coalesce((F.shiftright(x, 24) == F.shiftright(y, 24)) & full, F.lit(False))

            return F.filter(places, lambda x, i: same(x, F.get(places, i - 1)) | same(x, F.get(places, i + 1)))

        def length(starts: Column) -> Column:
            gaps = F.transform(starts, lambda x, i: F.least(F.lit(size).cast("long"), x - F.coalesce(F.get(starts, i - 1), F.lit(-size).cast("long"))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

        return let(let(packed, lambda p: F.sort_array(F.transform(repeated(p), lambda x: x.bitwiseAND(0xFFFFFF)))), length)

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))
    return F.when(F.size(words) < size, F.lit(0).cast("long")).otherwise(let(runs, covered))


def class_counts(text: Column) -> Column:
    """Characters of each class, each taken out of what the classes before it left."""

    def take(rest: Column, names: list[str], counts: list[Column]) -> Column:
        if not names:
            return F.struct(*counts, F.char_length(rest).alias("other"))
        name, *later = names
        return let(F.regexp_replace(rest, CLASSES[name], ""), lambda left: take(left, later, [*counts, (F.char_length(rest) - F.char_length(left)).alias(name)]))

    return take(text, list(CLASSES), [])


def measures(docs: DataFrame) -> DataFrame:
    """Counts of each text by which the rules judge; null has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    of_words = let(
        find_all(text, WORD),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words")),
    )
    return docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("lang"),
        of_words.alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        class_counts(text).alias("classes"),
    ).select("doc_id", "lang", "words.*", "n_symbols", "n_dup_lines", "classes")


def divergence_part(p: Column, q: Column) -> Column:
    """What one bin adds to the Jensen-Shannon divergence, in bits."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def common_words(docs: DataFrame) -> DataFrame:
    """Each short word of each document with its language and the number of times it stands there."""
    words = find_all(F.lower("text"), rf"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{{1,{COMMON_LENGTH}}}(?![^\x20\x09-\x0D])")
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.explode(words).alias("word"))


def assess(docs: DataFrame) -> DataFrame:
    """Measures, distances and verdict for each document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, char_distance, word_distance``.  A text
    of under 50 words, or with more than half its words in repeated runs of
    three, fails at once.  Documents without a language share a reference of
    their own; ids must be distinct.
    """
    found = measures(docs)
    names = [*CLASSES, "other"]
    reference = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), class_counts(F.coalesce("text", F.lit(""))).alias("c")).groupBy("lang").agg(*(F.sum(f"c.{n}").alias(n) for n in names))
    total = sum((F.col(n) for n in names), F.lit(0))
    reference = reference.select("lang", F.struct(*((F.col(n) / F.greatest(total, F.lit(1))).alias(n) for n in names)).alias("usual"))
    n_chars = sum((F.col(f"classes.{n}") for n in names), F.lit(0))
    char_distance = F.sqrt(F.greatest(sum((divergence_part(F.col(f"classes.{n}") / F.greatest(n_chars, F.lit(1)), F.col(f"usual.{n}")) for n in names), F.lit(0.0)), F.lit(0.0)))

    words = common_words(docs)
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    usual = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    usual = usual.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= COMMON_WORDS)  # of a language's common words
    usual = usual.withColumn("q", F.col("n") / F.sum("n").over(Window.partitionBy("lang"))).select("lang", "word", "q")
    own = words.join(F.broadcast(usual), ["lang", "word"]).groupBy("doc_id", "word", "q").agg(F.count("*").alias("n"))
    own = own.groupBy("doc_id").agg(F.sum("n").alias("total"), F.collect_list(F.struct("n", "q")).alias("bins"))  # at most COMMON_WORDS bins
    share = F.aggregate("bins", F.lit(1.0), lambda rest, b: rest + 2 * divergence_part(b["n"] / F.col("total"), b["q"]) - b["q"]) / 2
    own = own.select("doc_id", "total", F.sqrt(F.greatest(share, F.lit(0.0))).alias("word_distance"))

    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    odd_chars = (n_chars >= LEAST_CHARS) & (F.col("char_distance") > CHAR_LIMIT)
    odd_words = (F.coalesce("total", F.lit(0)) >= LEAST_WORDS) & (F.col("word_distance") > WORD_LIMIT)
    return (
        found.join(F.broadcast(reference), "lang")  # a row per language
        .withColumn("char_distance", char_distance)
        .join(own, "doc_id", "left")
        .withColumns({"base_failed": base_failed, "kept": ~base_failed & ~odd_chars & ~F.coalesce(odd_words, F.lit(False))})
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance")
    )


def assess_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return assess(spark.read.parquet(f"{root}/documents.parquet"))
