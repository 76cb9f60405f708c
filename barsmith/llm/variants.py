"""Spelling variants: words of a corpus that differ by one letter, grouped under the common form.

Two words one edit apart share their first half or their second half.  So each
word asks for its like twice: once among the words that begin with its first
half, once among those that end with its second half.  Spark deals the words by
these halves into blocks of a bounded size.  A block is searched through an
FM-index of its words, written one after the other between delimiters: the
exact half narrows the range of suffix ranks, which is then extended letter by
letter across the other half with one error allowed.  Words that share a first
half are indexed in reverse, so that both directions extend in the same way.

A half that very many words have is split over several blocks; its words ask in
each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tables import stored

#: Latin letters, the accented ones of Western Europe included.
LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_CHARS = 7
LEAST_COUNT = 2
#: A near word is the form of another if it is so many times as frequent.
TIMES = 10
#: Words in an index, about.
BLOCK_WORDS = 30_000


class SuffixRanks:
    """FM-index of distinct words: each step narrows a range of suffix ranks by the letter before it.

    ``text`` holds the words between delimiters (0), ``starts`` the place of each
    word's first letter.  A letter's place among the sorted pairs of letter and
    rank is where its suffixes begin, so one search is a whole step.
    """

    def __init__(self, words: list[str]):
        raw = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32)
        letters, codes = np.unique(raw, return_inverse=True)
        self.text, self.size, self.letters = codes.astype(np.int64), len(codes), len(letters)
        self.ends = np.flatnonzero(self.text == 0)[1:]
        self.starts = np.r_[0, self.ends[:-1]] + 1
        order = self._suffixes()
        self.before = self.text[order - 1]
        self.pairs = np.sort(self.before * (self.size + 1) + np.arange(self.size))
        self.word_of_rank = np.searchsorted(self.ends, order[: len(words) + 1], side="right")

    def _suffixes(self) -> np.ndarray:
        """Suffixes in order, by prefixes of doubling length."""
        bits = int(self.letters).bit_length()
        reach = 62 // bits
        padded = np.r_[self.text, np.zeros(reach, np.int64)]
        key = np.zeros(self.size, np.int64)
        for k in range(reach):
            key = key << bits | padded[k : k + self.size]
        while True:
            order = np.argsort(key, kind="stable")
            ranks = np.empty(self.size, np.int64)
            ranks[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
            if ranks[order[-1]] == self.size - 1:
                return order
            beyond = np.zeros(self.size, np.int64)
            beyond[: max(self.size - reach, 0)] = ranks[reach:] + 1
            key, reach = ranks * (self.size + 1) + beyond, reach * 2

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = letter * (self.size + 1)
        return np.searchsorted(self.pairs, at + low), np.searchsorted(self.pairs, at + high)


def near_words(index: SuffixRanks, asking: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words with one edit between them, outside the last ``exact`` letters, which both have.

    ``asking`` numbers the words that ask.  Returns asking and found word of each pair, once.
    """
    low = np.zeros(len(asking), np.int64)
    low, high = index.step(low, low, np.full(len(asking), index.size))
    place, split = index.ends[asking] - 1, index.ends[asking] - exact
    live = np.arange(len(asking))
    while len(live := live[place[live] >= split[live]]):
        low[live], high[live] = index.step(index.text[place[live]], low[live], high[live])
        place[live] -= 1
    # States without an error yet, then those with one: asking word, next letter to match, range.
    clean = (asking, place, low, high)
    erring = tuple(np.zeros(0, np.int64) for _ in range(4))
    found = [np.zeros((2, 0), np.int64)]
    while len(clean[0]) or len(erring[0]):
        # A range of one suffix holds the asking word alone.
        clean = tuple(c[clean[3] - clean[2] > 1] for c in clean)
        word, place, low, high = clean
        within = place >= index.starts[word]
        width = np.minimum(high - low, index.letters)
        state = np.repeat(np.arange(len(word)), width)
        turn = np.arange(len(state)) - np.repeat(np.cumsum(width) - width, width)
        letter = np.where((high - low)[state] > index.letters, turn, index.before[np.minimum(low[state] + turn, index.size - 1)])
        state, letter = np.divmod(np.unique(state * index.letters + letter), index.letters)
        state, letter = state[letter > 0], letter[letter > 0]
        lower, higher = index.step(letter, low[state], high[state])
        replaced = within[state] & (letter != index.text[place[state]])
        branches = [
            (word[state], place[state], lower, higher),
            (word[state][replaced], place[state][replaced] - 1, lower[replaced], higher[replaced]),
            (word[within], place[within] - 1, low[within], high[within]),
        ]
        word, place, low, high = (np.concatenate(c) for c in zip(erring, *branches))
        some = high > low
        word, place, low, high = word[some], place[some], low[some], high[some]
        low, high = index.step(index.text[place], low, high)
        some = high > low
        done = some & (place < index.starts[word])
        found.append(np.stack([word[done], index.word_of_rank[low[done]]]))
        some &= ~done
        erring = (word[some], place[some] - 1, low[some], high[some])
        word, place, low, high = (c[within] for c in clean)
        clean = (word, place - 1, *index.step(index.text[place], low, high))
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return pairs[0], pairs[1]


def _starts_alike(index: SuffixRanks, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether the words ``a`` and ``b`` have their first ``n`` letters in common."""
    alike, at = np.ones(len(a), bool), 0
    while len(live := np.flatnonzero(alike & (n > at))):
        # Every place up to the shorter word's delimiter lies inside the text.
        alike[live] = index.text[index.starts[a[live]] + at] == index.text[index.starts[b[live]] + at]
        at += 1
    return alike


def search_block(block: pa.Table) -> pa.Table:
    """How many near words each asking word of a block has there, and the most frequent of them.

    Rows are ``side, part, word, n, asks, indexed``.  Words of both sides may
    share a block; each side has its own index.  A pair counts only within
    a ``part``, the words dealt together, and only on one side.
    """
    out = []
    for side in (0, 1):
        rows = block.filter(pc.equal(block["side"], side))
        if not len(rows):
            continue
        texts = rows["word"].to_pylist()
        words, number = np.unique(np.array(texts, object), return_inverse=True)
        index = SuffixRanks([w[::-1] for w in words] if side == 0 else list(words))
        parts, part = np.unique(rows["part"].to_numpy(), return_inverse=True)
        count = np.zeros(len(words), np.int64)
        count[number] = rows["n"].to_numpy()
        asks, indexed = (rows[c].to_numpy(zero_copy_only=False) for c in ("asks", "indexed"))
        length = index.ends - index.starts
        asking = np.unique(number[asks])
        first = length[asking] // 2
        a, b = near_words(index, asking, first if side == 0 else length[asking] - first)
        if side == 1:  # those that share the first half, too, are found there
            keep = ~_starts_alike(index, a, b, length[a] // 2)
            a, b = a[keep], b[keep]
        # An asking word stands in one part of a block, or in several of the same half, each with its own words.
        held = np.sort(number[indexed] * len(parts) + part[indexed])
        at = np.unique(number[asks] * len(parts) + part[asks])
        begin, end = np.searchsorted(at, a * len(parts)), np.searchsorted(at, (a + 1) * len(parts))
        pair = np.repeat(np.arange(len(a)), end - begin)
        which = at[np.arange(len(pair)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[pair]] % len(parts)
        wanted = b[pair] * len(parts) + which
        place = np.minimum(np.searchsorted(held, wanted), max(len(held) - 1, 0))
        pair = pair[held[place] == wanted] if len(held) else pair[:0]
        a, b = a[pair], b[pair]
        if not len(a):
            continue
        order = np.lexsort((b, -count[b], a))
        a, b = a[order], b[order]
        begins = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        best = b[begins]
        out.append(pa.table({
            "word": pa.array(words[a[begins]]),
            "n_near": np.diff(np.r_[begins, len(a)]),
            "form": pa.array(words[best]),
            "form_n": count[best],
        }))
    shape = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    return pa.concat_tables(out).cast(shape) if out else shape.empty_table()


def nearest(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, n_near, form, form_n`` for each of the distinct ``word, n`` that has a near word; ``form`` is the most frequent."""
    spark = words.sparkSession
    length = F.char_length("word")
    own = F.floor(length / 2)

    def halves(side: int, key, sizes: list) -> DataFrame:
        """A word is asked for by words of its length, or one letter longer or shorter."""
        size = F.explode(F.array_distinct(F.array(*sizes)))
        rows = words.select(F.lit(side).alias("side"), "word", "n", size.alias("size"), own.alias("own"), length.alias("length"))
        mine = F.col("own") if side == 0 else F.col("length") - F.col("own")
        return rows.select("side", "word", "n", F.xxhash64("side", "size", key).alias("half"), (F.col("size") == mine).alias("asks"))

    firsts = [F.floor((length + d) / 2).cast("int") for d in (-1, 0, 1)]
    lasts = [F.ceil((length + d) / 2).cast("int") for d in (-1, 0, 1)]
    rows = halves(0, F.expr("left(word, size)"), firsts).union(halves(1, F.expr("right(word, size)"), lasts))
    total = words.count()
    large = rows.groupBy("half").agg(F.count("*").alias("size")).where(F.col("size") > block_words)
    split = rows.join(large, "half", "left").withColumn("parts", F.coalesce(F.ceil(F.col("size") / block_words), F.lit(1)))
    # The words of a large half meet on a grid: each asks along its row, and is found along its column.
    mine, each = F.pmod(F.xxhash64("word"), F.col("parts")), F.sequence(F.lit(0), F.col("parts") - 1)
    row = F.when(F.col("asks"), F.transform(each, lambda k: F.col("mine") * F.col("parts") + k)).otherwise(F.array().cast("array<long>"))
    column = F.transform(each, lambda k: k * F.col("parts") + F.col("mine"))
    dealt = split.withColumn("mine", mine).withColumn("at", F.explode(F.array_union(row, column)))
    asks = F.col("asks") & (F.floor(F.col("at") / F.col("parts")) == F.col("mine"))
    part = F.xxhash64("half", "at")
    blocks = max(1, -(-4 * total // block_words))
    block = F.pmod(F.xxhash64(F.lit(1), "half", "at"), F.lit(blocks)).alias("block")
    rows = dealt.select(block, "side", part.alias("part"), "word", "n", asks.alias("asks"), (F.col("at") % F.col("parts") == F.col("mine")).alias("indexed"))
    found = rows.groupBy("block").applyInArrow(search_block, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form that the links ``word, form`` lead to.

    Every form is at least ``TIMES`` as frequent as its word, so chains are short.
    """
    root = forms.select("word", F.col("form").alias("root"))
    while True:
        root = stored(root)
        further = root.toDF("root", "next")
        if root.join(further, "root", "left_semi").isEmpty():
            return root
        root = root.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def count_words(occurrences: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the distinct values of column ``word`` that are long and frequent enough; null does not count."""
    return occurrences.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def document_words(docs: DataFrame, least_chars: int = LEAST_CHARS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``word``, with the columns ``keep``: each run of ``least_chars`` or more Latin letters in the texts, ASCII ones in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_chars},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(*keep, F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def group_variants(words: DataFrame, times: int = TIMES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the distinct words ``word, n`` of Latin letters.

    Two words are near if one letter is inserted, deleted or replaced.  A
    word's form is its most frequent near word (of several the first in
    order), if that has at least ``times`` as many occurrences, else null;
    its root is where its forms end, the word itself without one.  No words
    give no rows.
    """
    words = stored(words.select("word", "n"))
    near = nearest(words, block_words)
    all_words = stored(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *(
        F.when(F.col("form_n") >= times * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n"))))
    root = roots(all_words.where("form is not null").select("word", "form"))
    return all_words.join(root, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, root: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return group_variants(count_words(document_words(spark.read.parquet(f"{root}/documents.parquet"))))
