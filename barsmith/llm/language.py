"""Language identification in two steps: first the family, then the language within it.

A text is the histogram of its byte trigrams, letters in lower case.  A
logistic regression tells the families apart.  Within a family, where
languages share words and endings, a linear support vector machine for each
pair of languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from barsmith.llm.tables import stored
from barsmith.llm.texts import _LOWER, blocks

#: Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "uralic": ["et", "fi", "hu"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
BUCKETS = 2048
#: Labelled rows of a language that training uses, on average; more rows are drawn down to it by a hash of the id.
SAMPLE_PER_LANGUAGE = 800


def histograms(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and unit-length trigram histograms of one group of rows after the other."""
    for block in blocks(column, rows=512):
        lower, out = _LOWER[block.data], np.zeros((block.rows, BUCKETS), np.float32)
        lower[(lower >= ord("0")) & (lower <= ord("9"))] = 0
        if len(lower) > 2:
            code = lower[:-2].astype(np.uint32) | lower[1:-1].astype(np.uint32) << 8 | lower[2:].astype(np.uint32) << 16
            bucket = (code * np.uint32(2654435761)) >> np.uint32(21)
            row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
            keep = (row[:-2] == row[2:]) & (lower[1:-1] != 0)
            out = np.bincount(row[:-2][keep] * BUCKETS + bucket[keep], minlength=block.rows * BUCKETS).reshape(block.rows, BUCKETS)
            out = np.sqrt(out, dtype=np.float32)
            out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
        yield block.first, out


def train(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> dict:
    """Fit family and pair models on ``text`` and ``lang``; rows without either are left out.

    At most about ``sample`` rows of each language are used, so the time and
    memory of training do not grow with the table.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    if len(counts) < 2:
        return {"languages": sorted(counts), "families": {}}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in histograms(batch.column("text")):
                values = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, BUCKETS, dtype=np.int32), pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, len(rows)), values], ["lang", "x"])

    rows = stored(drawn.mapInArrow(features, "lang string, x array<float>")).select("lang", array_to_vector("x").alias("features"))
    rows.cache()
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)

    def label(of: dict[str, int]) -> Column:
        return F.create_map(*(F.lit(x) for k, v in of.items() for x in (k, float(v))))[F.col("lang")].alias("label")

    model: dict = {"languages": sorted(counts), "families": families, "pairs": {}}
    if len(families) > 1:
        number = {lang: i for i, langs in enumerate(families.values()) for lang in langs}
        fit = LogisticRegression(family="multinomial", maxIter=20, regParam=1e-4).fit(rows.select(label(number), "features"))
        model["family"] = fit.coefficientMatrix.toArray().astype(np.float32), fit.interceptVector.toArray()
    for langs in families.values():
        for a, b in combinations(langs, 2):
            pair = rows.where(F.col("lang").isin(a, b)).select(label({a: 0, b: 1}), "features")
            fit = LinearSVC(maxIter=20, regParam=1e-4).fit(pair)
            model["pairs"][a, b] = fit.coefficients.toArray().astype(np.float32), float(fit.intercept)
    rows.unpersist()
    return model


def scores(model: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the chosen language among the model's, and how sure the choice is."""
    languages, families = model["languages"], list(model["families"].values())
    if not families:
        return np.zeros(len(x), np.int64), np.ones(len(x))
    sure = np.ones((len(x), len(families)))
    if len(families) > 1:
        weights, intercept = model["family"]
        z = x @ weights.T + intercept
        sure = np.exp(z - z.max(axis=1, keepdims=True))
        sure /= sure.sum(axis=1, keepdims=True)
    votes = np.zeros((len(x), len(languages)))
    for k, langs in enumerate(families):
        votes[:, [languages.index(lang) for lang in langs]] = 1.0
        for a, b in combinations(langs, 2):
            weights, intercept = model["pairs"][a, b]
            second = 1 / (1 + np.exp(-np.clip(2 * (x @ weights + intercept), -30, 30)))
            votes[:, languages.index(a)] += 1 - second
            votes[:, languages.index(b)] += second
        inside = [languages.index(lang) for lang in langs]
        if len(langs) > 1:
            votes[:, inside] = (votes[:, inside] - 1) / (len(langs) - 1)
        votes[:, inside] += np.where(sure.argmax(axis=1) == k, 2.0, 0.0)[:, None]
    best = votes.argmax(axis=1)
    return best, np.clip(sure.max(axis=1) * (votes[np.arange(len(x)), best] - 2), 0, 1)


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """``lang_pred`` and ``score`` beside the other columns of ``docs``.

    Null texts, texts without a letter, and all texts of a model that saw no
    language give ``und`` with score 0.
    """
    languages = model["languages"]
    others = docs.drop("lang_pred", "score")
    shape = StructType([*others.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            names: list[str] = []
            sure: list[float] = []
            for first, x in histograms(texts):
                best, score = scores(model, x) if languages else (np.zeros(len(x), np.int64), np.zeros(len(x)))
                for text, i, s in zip(texts.slice(first, len(x)), best.tolist(), score.tolist()):
                    known = bool(languages) and any(map(str.isalpha, text.as_py() or ""))
                    names.append(languages[i] if known else "und")
                    sure.append(s if known else 0.0)
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(sure, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return others.mapInArrow(run, shape)


def held_out() -> Column:
    """A quarter of the documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from a model of the documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs.where(~held_out()))
    texts = docs.select("doc_id", held_out().alias("held_out"), "text")
    return predict(texts, model).drop("text")
