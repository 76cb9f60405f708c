"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from barsmith.llm import collocations


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        often = [p for p, n in f.items() if n >= least and len(p) > 1]
        inside = {(p[i:j], f[p]) for p in often for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        ranked = []
        for p in often:
            if (p, f[p]) not in inside:
                score, _, l, r = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(3)
    words = ["a", "b", "Bo", "cé", "CÉ", "d#", "e f", "g"]
    rows = [(None, "a b a b a b"), ("en", None), ("en", ""), ("en", " \t. ,\n"), (None, None), ("x\ty", "a " * 3000)]
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", " ", ". ", "\n", ","]) for _ in range(rng.randint(1, 60)))
        rows += [(rng.choice(["en", "de", None]), text)] * rng.choice([1, 1, 1, 4])
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'x' as phrase")
    for least, top in ((5, 2000), (40, 10)):
        found = collocations.collocations(docs, least=least, top=top).collect()
        want = expected(rows, least, top)
        assert len(found) == len(want) > 10
        assert {tuple(r) for r in found} == want
    assert collocations.collocations(docs.limit(0)).collect() == []
