"""Components against a plain search, and few rounds on a long chain."""

from __future__ import annotations

import random

from barsmith.llm import components as C
from barsmith.llm.tables import Rounds


def expected(links: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out: dict[int, int] = {}
    for node in sorted(near):
        todo = [node] if node not in out else []
        while todo:
            at = todo.pop()
            if at not in out:
                out[at] = node
                todo += near[at]
    return out


def test_components_equal_a_search(spark):
    rng = random.Random(7)
    links = [(rng.randrange(-500, 500), rng.randrange(-500, 500)) for _ in range(450)]
    links += [(i, i + 1) for i in range(1000, 1300)] + [(2000, i) for i in range(2001, 2200)]
    links = [(a, b) for a, b in links if a != b]
    found = C.components(spark.createDataFrame([*links, *links[:50], (9999, 9999)], "a long, b long")).collect()
    assert len(found) == len(expected(links)) and {r.node: r.component for r in found} == expected(links)
    assert C.components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_rounds_follow_the_logarithm(spark, monkeypatch):
    made = []
    stored = Rounds.stored
    monkeypatch.setattr(Rounds, "stored", lambda self, df: made.append(self.path) or stored(self, df))
    ids = random.Random(8).sample(range(10**9), 20_000)
    found = C.components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert [tuple(r) for r in found.select("component").distinct().collect()] == [(min(ids),)]
    assert len(made) < 60
    folder = spark._jvm.org.apache.hadoop.fs.Path(made[0])
    assert not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
