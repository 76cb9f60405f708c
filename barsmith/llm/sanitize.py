"""Personal data, and the terms that give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by
pattern.  A name that always comes with one address reveals that address even
when it is masked, wherever the two stand in a text.  The corpus tells how strongly: the pointwise mutual
information of a term and an entity, measured over documents, is set against
the information of the entity itself.  At a ratio of 1 the term occurs only
with the entity, and whoever reads the one knows the other.  Terms at or above
a threshold are removed from every document that holds the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.columns import find_all, let
from barsmith.llm.tables import stored

_LOCAL = "A-Za-z0-9._%+-"
#: Patterns by kind, in the order of the digest.  A match may not start inside
#: a run that failed already, so long runs take linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to match at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
TERM = r"\p{L}{3,}+"
#: Documents that must hold both a term and an entity before the term is judged.
SUPPORT = 3
THRESHOLD = 0.9


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(d: Column, i: Column) -> Column:
        x = F.when(i % 2 == 1, 2 * d.cast("int")).otherwise(d.cast("int"))
        return F.when(x > 9, x - 9).otherwise(x)

    return F.aggregate(F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """Whether a match of the pattern is an item of its kind."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: let(F.ltrim(part, F.lit("0")), lambda x: (F.length(x) <= 3) & (F.coalesce(x.try_cast("int"), F.lit(0)) <= 255)))
    if kind == "card":
        return let(_digits(match), lambda d: F.when(F.length(d).between(13, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches with ``start`` and ``end``, in characters: the text between them gives the places."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def add(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.element_at(done, -1)["end"], F.lit(0)) + pair["gap"]
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + F.char_length(pair["value"])).alias("end"), pair["value"].alias("value"))))

    def place(values: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        pairs = let(gaps, lambda g: F.transform(values, lambda v, i: F.struct(F.char_length(F.get(g, i)).alias("gap"), v.alias("value"))))
        # element_at fails on an empty array, so the first match starts from a made-up one
        start = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value")))
        return F.slice(F.aggregate(pairs, start, add), 2, F.size(values) + 1)

    return F.when(F.rlike(text, pattern), let(find_all(text, pattern), place)).otherwise(none)


def _items(text: Column, kind: str) -> Column:
    """The items of one kind in a text; texts without its hint are not searched."""
    place = F.lit(list(PATTERNS).index(kind)).alias("order")
    item = lambda m: F.struct(place, F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"))
    hint = text.contains("@") if kind == "email" else text.rlike(HINTS[kind])
    found = F.transform(F.filter(matches(text, PATTERNS[kind]), lambda m: valid(kind, m["value"])), item)
    return F.when(hint, found).otherwise(F.array().cast("array<struct<order:int,kind:string,start:int,end:int,value:string>>"))


def entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``found``, the personal data of each text as ``order, kind, start, end, value``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", "text", F.concat(*(_items(text, kind) for kind in PATTERNS)).alias("found"))


def _terms(text: Column) -> Column:
    """The distinct words of a text outside its email addresses, as written; no other item has letters."""
    return F.array_distinct(find_all(F.regexp_replace(text, PATTERNS["email"], " "), TERM))


def revealing_terms(docs: DataFrame, found: DataFrame, threshold: float = THRESHOLD, support: int = SUPPORT) -> DataFrame:
    """``doc_id`` and ``terms``: the words of a document, in lower case, that reveal an entity in it.

    A term counts wherever it stands in a document.  An entity or a pair seen in
    fewer than ``support`` documents gives no estimate and no term.

    A pair is never more frequent than its entity, so a term in more than
    ``n * (n_entity / n) ** threshold`` documents cannot reveal it.  Pairs are
    made of the rarer terms only.
    """
    entity = lambda e: F.lower(F.concat(e["kind"], F.lit(":"), F.when(e["kind"] == "email", e["value"]).otherwise(_digits(e["value"]))))
    lower = F.array_distinct(F.transform(_terms(F.col("text")), lambda t: F.lower(t)))
    holders = found.where("size(found) > 0").select("doc_id", F.array_distinct(F.transform("found", entity)).alias("entities"), lower.alias("terms"))
    holders = stored(holders)  # read twice
    held = holders.select("doc_id", F.explode("entities").alias("entity"))

    total = docs.agg(F.count("*").alias("n"))
    rare = F.col("n") * F.pow(F.col("n_entity") / F.col("n"), F.lit(threshold)) * (1 + 1e-9)
    entity_docs = held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= support)
    entity_docs = entity_docs.crossJoin(F.broadcast(total)).where("n_entity < n").withColumn("most", rare)  # a single row
    held = stored(held.join(entity_docs, "entity"))  # read twice

    words = docs.select(F.explode(F.array_distinct(find_all(F.lower("text"), TERM))).alias("term"))
    common = words.groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") >= support)
    able = holders.join(held.groupBy("doc_id").agg(F.max("most").alias("most_any")), "doc_id")
    terms = able.select("doc_id", "most_any", F.explode("terms").alias("term")).join(common, "term").where("n_term <= most_any")
    pairs = stored(terms.join(held, "doc_id").where("n_term <= most").select("doc_id", "entity", "term", "n_term", "n_entity", "n"))  # read twice

    judged = pairs.groupBy("entity", "term", "n_term", "n_entity", "n").agg(F.count("*").alias("n_pair")).where(F.col("n_pair") >= support)
    shared = F.log2(F.col("n_pair") * F.col("n") / (F.col("n_entity") * F.col("n_term")))
    revealing = judged.where(shared >= threshold * F.log2(F.col("n") / F.col("n_entity"))).select("entity", "term")
    return pairs.join(revealing, ["entity", "term"]).groupBy("doc_id").agg(F.collect_set("term").alias("terms"))


def find_personal(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """All spans of each text to mask, as ``found`` (personal data) and ``terms`` (words that reveal it).

    Null counts as an empty text; ids must be distinct.
    """
    docs = docs.select("doc_id", "text")
    found = entities(docs)
    none = F.array().cast("array<struct<start:int,end:int>>")
    text = F.when(F.size("found") > 0, F.col("text"))  # no other text has terms to look for
    joined = found.select("doc_id", "found", text.alias("text")).join(revealing_terms(docs, found, threshold), "doc_id", "left")
    written = F.filter(_terms(F.col("text")), lambda t: F.array_contains("terms", F.lower(t)))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(written, "|"), F.lit(r")(?!\p{L})"))
    places = let(pattern, lambda p: F.transform(matches(F.col("text"), p), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    apart = F.filter(places, lambda t: ~F.exists("found", lambda f: (f["start"] < t["end"]) & (f["end"] > t["start"])))
    return joined.select("doc_id", "found", F.when(F.col("terms").isNotNull(), apart).otherwise(none).alias("terms"))


def sanitize(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with personal data generalised to its kind, as in ``<email>``, and revealing terms removed."""
    spans = find_personal(docs, threshold).toDF("_doc_id", "_found", "_terms")
    mask = F.array_sort(
        F.concat(
            F.transform("_found", lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), F.concat(F.lit("<"), f["kind"], F.lit(">")).alias("by"))),
            F.transform("_terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit("").alias("by"))),
        )
    )

    def write(done: Column, m: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, m["start"] - done["at"])
        taken = m["start"] < done["at"]  # inside a span that is masked already
        return F.struct(F.when(taken, done["text"]).otherwise(F.concat(done["text"], gap, m["by"])).alias("text"), F.greatest(done["at"], m["end"]).alias("at"))

    masked = F.aggregate(mask, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), write)
    whole = let(masked, lambda m: F.concat(m["text"], F.substring(F.col("text"), m["at"] + 1, F.char_length("text"))))
    joined = docs.join(spans, F.col("doc_id") == F.col("_doc_id"), "left")
    return joined.select(*(F.when(F.size(F.coalesce("_found", F.array())) > 0, whole).otherwise(F.col("text")).alias("text") if c == "text" else docs[c] for c in docs.columns))


def spans_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def inspect_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data, and of terms that reveal it, in every document."""
    found = find_personal(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    terms = F.transform("terms", lambda t: F.struct(F.lit("term").alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    base = F.transform("found", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    return found.select("doc_id", *(count(kind) for kind in PATTERNS), F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.concat(base, terms)).alias("spans"))
