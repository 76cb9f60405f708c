"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from barsmith.llm import variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: dict[str, int], times: int = variants.TIMES) -> dict[str, tuple]:
    form, near = {}, {}
    for a, n in words.items():
        others = [b for b in words if one_edit(a, b)]
        near[a] = len(others)
        best = min(others, key=lambda b: (-words[b], b), default=None)
        form[a] = best if best is not None and words[best] >= times * n else None
    out = {}
    for a, n in words.items():
        root = a
        while form[root] is not None:
            root = form[root]
        out[a] = (form[a], root, n, near[a], words.get(form[a]))
    return out


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = {"abcdefg": 5000, "abcdefgh": 400, "abcdefghi": 30, "abcdefghij": 2, "aaaaaaa": 7, "aaaaaaaa": 70, "aaaaaaaaa": 700, "éàçèêôû": 3, "éàçèêôüû": 30}
    words["z" * 3000], words["z" * 3001] = 2, 20
    for _ in range(1500):  # few letters and shared beginnings, so that there are many near words
        words[rng.choice(["", "stem", "stemming"]) + "".join(rng.choice("abc") for _ in range(rng.randint(7, 9)))] = rng.choice([2, 3, 30, 400, 5000])
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    for block_words in (variants.BLOCK_WORDS, 100):  # the small blocks split the shared halves
        found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in variants.group_variants(table, block_words=block_words).collect()}
        assert found == expected(words)


def test_words_of_documents(spark):
    rows = [(1, "Spelling SPELLING, spelling! naïveté naïveté short 123"), (2, None), (None, ""), (None, "Spelling\u0000spelling2spelling")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as word", "2 as n")
    assert {tuple(r) for r in variants.count_words(variants.document_words(docs)).collect()} == {("spelling", 6), ("naïveté", 2)}
    assert variants.group_variants(variants.count_words(variants.document_words(docs.limit(0)))).collect() == []
