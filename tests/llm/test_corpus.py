"""Corpus operators against plain versions of what they compute, on small made-up texts with odd rows."""

from __future__ import annotations

import base64
import collections
import gzip
import hashlib
import os
import random
import re

import pytest

import corpus_pipeline
from barsmith.llm import decontamination, divergence, language, linechunks, neardup, passages, sanitize, warc

RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choice("abcdefghiklmnoprstuw") for _ in range(RNG.randrange(3, 9))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, n string"


def made_up(n: int) -> list[str]:
    return [RNG.choice(VOCABULARY) for _ in range(n)]


def frame(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], "s", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd() -> list[str | None]:
    return [None, "", " ", "\n\n", "one", "a b", "a b", "é" * 50, " ".join(made_up(20000)), "!!! ###"]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_equal_a_plain_search(spark):
    items = [made_up(n) for n in (3, 9, 10, 25, 40)]
    texts = odd()
    for i in range(60):
        words = made_up(80)
        words[20:20] = items[i % 5][i % 3 :] if i % 2 else []
        texts.append(", ".join(words).title())
    texts.append(" ".join(items[1] * 30))
    bench = [(str(i), " ".join(w)) for i, w in enumerate(items)] + [("none", None), ("blank", "- -"), ("twin", " ".join(items[3]))]
    found = {r.doc_id: r for r in decontamination.find_passages(frame(spark, texts), spark.createDataFrame(bench, "item_id string, text string")).collect()}
    windows = collections.defaultdict(set)
    for name, text in bench:
        w = plain_words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(name)
    for i, text in enumerate(texts):
        words, hit, names = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= own
        assert (found[i].n_words, found[i].n_hit, found[i].items, found[i].contaminated) == (len(words), len(hit), sorted(names), bool(hit))
        assert len(hit) == sum(len(plain_words(text[s.start : s.end])) for s in found[i].spans)


def test_benchmark_passages_are_the_same_in_several_passes(spark, monkeypatch):
    items = [made_up(12) for _ in range(8)]
    bench = spark.createDataFrame([(str(i // 2), " ".join(w)) for i, w in enumerate([*items, items[0], items[0]])], "item_id string, text string")
    texts = [" ".join([*made_up(9), *items[i % 8], *items[(i + 3) % 8], *made_up(9)]) for i in range(16)] + odd()
    docs = spark.createDataFrame([(None if i % 3 else i % 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    once = decontamination.find_passages(docs, bench).collect()
    monkeypatch.setattr(decontamination, "ITEMS_BYTES", 300)
    assert sorted(map(repr, decontamination.find_passages(docs, bench).collect())) == sorted(map(repr, once))
    assert len(once) == len(texts)


def test_near_duplicates_join_what_is_alike(spark):
    """Sampling may miss a pair, so links are counted; what it joins must be linked by all pairs, too."""
    rng = random.Random(11)
    texts = odd()
    for _ in range(150):
        base = [rng.choice(VOCABULARY) for _ in range(200)]
        for edits in (0, 1, 3, 60):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(200)] = rng.choice(VOCABULARY)
            texts.append(" ".join(copy))
    found = {r.doc_id: r.class_id for r in neardup.classes(frame(spark, texts)).collect()}
    runs = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := plain_words(t)) else set() for t in texts]
    links, joined, label = 0, 0, list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(runs[a] & runs[b])
            if both / max(len(runs[a]) + len(runs[b]) - both, 1) >= 0.8 or texts[a] == texts[b] is not None:
                links, joined = links + 1, joined + (found[a] == found[b])
                label = [label[b] if x == label[a] else x for x in label]
    assert links > 400 and joined >= 0.98 * links
    assert len({(found[i], label[i]) for i in range(len(texts))}) == len(set(found.values()))


def barely_alike(rng, n):
    """Pairs of texts that have 176 of 216 runs in common, just enough."""
    for _ in range(n):
        words = [rng.choice(VOCABULARY) for _ in range(200)]
        yield " ".join(words), " ".join("changed" if i % 50 == 20 else w for i, w in enumerate(words))


def test_the_pipeline_keeps_one_of_each_pair(spark):
    docs = frame(spark, [text for pair in barely_alike(random.Random(8), 500) for text in pair])
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(0, 1000, 2))


def test_near_duplicates_lose_no_link(spark):
    rng, texts, label = random.Random(7), [], []
    for pair in barely_alike(rng, 500):
        label += [len(texts)] * 2
        texts += pair
    for _ in range(10):  # each text is the one before it with some words changed
        words = [rng.choice(VOCABULARY) for _ in range(120)]
        first = len(texts)
        for _ in range(25):
            words = list(words)
            for _ in range(3):
                words[rng.randrange(120)] = rng.choice(VOCABULARY)
            texts.append(" ".join(words))
        runs = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts[first:])]
        own = list(range(first, len(texts)))
        for a in range(25):
            for b in range(a):
                if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                    own = [min(own[a], own[b]) if x in (own[a], own[b]) else x for x in own]
        label += own
    assert 530 < len(set(label)) < 740
    assert {r.doc_id: r.class_id for r in neardup.classes(frame(spark, texts)).collect()} == dict(enumerate(label))


def test_copies_that_were_each_changed_join_where_they_are_alike(spark):
    source, texts = made_up(140), []
    for i in range(30):
        copy = list(source)
        for at in range(i % 10):
            copy[at * 14 + i // 10] = made_up(1)[0] + "x" * i
        texts.append(" ".join(copy))
    others = [" ".join(made_up(20)) for _ in range(700)]  # with them, the copies are no common text
    found = {r.doc_id: r.class_id for r in neardup.classes(frame(spark, texts + others)).collect()}
    runs = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(plain_words, texts)]
    for i in range(30):
        nearest = max(len(runs[i] & runs[j]) / len(runs[i] | runs[j]) for j in range(30) if i != j)
        if not 0.78 < nearest < 0.86:
            assert (found[i] == 0) == (nearest > 0.8), (i, nearest)


def test_shared_passages_are_found_and_others_left(spark):
    texts, shared = odd(), set()
    for i in range(40):
        first, second = made_up(200), made_up(200)
        if i % 2:
            second[90:90] = first[50:150]
            shared.add(len(texts) + 1)
        texts += [" ".join(first), " ".join(second)]
    rows = passages.repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id for r in rows} == shared
    for r in rows:  # the last paragraph may reach a little past what is shared
        both = texts[r.doc_id][r.start : r.end], texts[r.kept_doc_id][r.kept_start : r.kept_end]
        assert r.similarity >= 0.8 and len(os.path.commonprefix(both)) >= 0.8 * len(both[0])


def test_passages_at_one_distance_are_found_each(spark):
    texts, wanted = [], {}
    for i in range(30):  # the same head and foot, with as many other words between them
        head, foot, between = made_up(60), made_up(60), 30 + 10 * i
        texts += [" ".join([*head, *made_up(between), *foot]) for _ in range(2)]
        wanted[2 * i + 1] = {" ".join(head), " ".join(foot)}
    found = {i: set() for i in wanted}
    for r in passages.repeated_passages(frame(spark, texts)).collect():
        assert texts[r.doc_id][r.start : r.end] == texts[r.kept_doc_id][r.kept_start : r.kept_end]
        found[r.doc_id].add(texts[r.doc_id][r.start : r.end])
    assert sum(len(found[i] & wanted[i]) for i in wanted) >= 54  # of 60; a few have too few whole paragraphs


def test_no_passage_of_enough_words_is_left_out(spark):
    """Every run of 18 words that an earlier document has lies in a passage, and all that have it are one cluster."""
    rng, texts = random.Random(5), []
    for i in range(120):  # made-up words around a passage, of which earlier documents may have less than enough
        passage = [rng.choice(VOCABULARY) for _ in range(18 + i % 9)]
        for part in (passage[:12], passage[-14:], passage, passage, passage[-18:]):
            texts.append(" ".join([*rng.choices(VOCABULARY, k=rng.randrange(30)), *part, *rng.choices(VOCABULARY, k=rng.randrange(30))]))
    covered = collections.defaultdict(list)
    for r in passages.repeated_passages(frame(spark, texts)).collect():
        covered[r.doc_id].append((r.start, r.end, r.cluster_id))
    places = collections.defaultdict(list)
    for i, text in enumerate(texts):
        found = [*WORD.finditer(text)]
        for a, b in zip(found, found[17:]):
            places[text[a.start() : b.end()]].append((i, a.start(), b.end()))
    repeated = [at for at in places.values() if at[0][0] < at[-1][0]]
    assert len(repeated) >= 120
    for at in repeated:
        clusters = [{c for start, end, c in covered[i] if start <= a and b <= end} for i, a, b in at if i > at[0][0]]
        assert set.intersection(*clusters)


def test_earlier_phrases_do_not_hide_a_passage(spark):
    shared, texts = [made_up(60) for _ in range(30)], []
    for passage in shared:
        for i in range(20):
            at = i * 48 // 19
            texts.append(" ".join([*made_up(30), *passage[at : at + 12], *made_up(30)]))
    first = len(texts)
    for passage in shared:
        texts += [" ".join([*made_up(40), *passage, *made_up(40)]) for _ in range(2)]
    found = {(r.doc_id, r.kept_doc_id) for r in passages.repeated_passages(frame(spark, texts)).where("n_words >= 60").collect()}
    assert found <= {(i + 1, i) for i in range(first, len(texts), 2)} and len(found) >= 27


def test_line_chunks_keep_the_first_of_each(spark):
    block = "\n".join(" ".join(made_up(6)) for _ in range(12))
    texts = [*odd(), block, "new start\n" + block + "\nnew end", " ".join(made_up(30))]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in linechunks.drop_repeated(docs).collect()}
    for i, text in enumerate(texts):
        if i != 11:
            assert found[i].text == text and found[i].n_removed == 0
    assert found[11].n_removed > 0 and found[11].text.startswith("new start") and found[11].text.endswith("new end")
    joined = docs.where("text is not null").select("text", linechunks.chunks(docs["text"]).alias("c")).collect()
    assert all("\n".join(c.text for c in r.c) == r.text for r in joined)


def test_repeated_lines_equal_a_plain_walk(spark):
    lines = [" ".join(made_up(4)) for _ in range(400)]
    texts = [*odd(), "\n".join(lines[:40]), "a\na\na\na\na", "\n".join([*lines[50:53], "", "", "", lines[53]])]
    for i in range(60):  # passages of one line and more, in other surroundings
        at, own = RNG.randrange(36), lines[60 + 5 * i : 65 + 5 * i]
        texts.append("\n".join([*own[:2], *lines[at : at + 1 + i % 5], *own[2:]]))
    texts.append("\n".join(["new", *lines[50:53], "", "", "", lines[53], "end"]))
    found = {r.doc_id: r.text for r in linechunks.drop_repeated(frame(spark, texts)).collect()}
    first = {}
    for i, text in enumerate(texts[:-1]):
        own, gone = (text or "").split("\n"), set()
        for k, pair in enumerate(zip(own, own[1:])):
            doc, line = first.setdefault(pair, (i, k))
            if re.search(r"\w", "".join(pair)) and (doc != i or line < k - 1):
                gone |= {k, k + 1}
        assert found[i] == (text if not gone else "\n".join(x for k, x in enumerate(own) if k not in gone))
    assert found[len(texts) - 1] == "new\nend"


def test_quality_counts_and_clean_texts(spark):
    texts = odd() + [" ".join(made_up(150)) for _ in range(30)] + ["the same three " * 40, "a b\na b\n\n\na b # $"]
    found = {r.doc_id: r for r in divergence.assess(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        want = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)
        got = found[i]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == want
        assert got.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert all(found[i].kept for i in range(len(odd()), len(odd()) + 30))


def test_personal_data_is_masked_with_what_reveals_it(spark):
    # Made-up names and addresses.
    texts = odd() + [f"{' '.join(made_up(8))} Zephyrine writes as zeph@mail.example and 10.0.0.{i} {' '.join(made_up(8))}" for i in range(6)]
    texts += ["card 4111 1111 1111 1111 not 4111 1111 1111 1112", "+49 (30) 1234-567", "1.2.3.999 999.1.1.1", "x" * 30000, "1" * 30000]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in sanitize.find_personal(docs).collect()}
    kinds = {i: [f.kind for f in r.found] for i, r in found.items() if r.found}
    n = len(odd())
    assert kinds == {**{n + i: ["email", "ip"] for i in range(6)}, n + 6: ["card"], n + 7: ["phone"]}
    clean = {r.doc_id: r.text for r in sanitize.sanitize(docs).collect()}
    assert all("Zephyrine" not in clean[n + i] and "<email>" in clean[n + i] and "<ip>" in clean[n + i] for i in range(6))
    assert all(clean[i] == texts[i] for i in range(n))


def test_revealing_names_go_from_the_whole_text(spark):
    # Made-up names and addresses.
    letters = [f"Dear {' '.join(made_up(3))}, Zephyrine here. {' '.join(made_up(60))} ZEPHYRINE {' '.join(made_up(60))} zeph@mail.example" for _ in range(5)]
    texts = [*letters, *("Dear all here " + " ".join(made_up(60)) for _ in range(200)), "Quillon Zephyrines"]
    clean = {r.doc_id: r.text for r in sanitize.sanitize(frame(spark, texts)).collect()}
    for i in range(5):
        assert "zephyrine" not in clean[i].lower() and clean[i].endswith("<email>") and clean[i].startswith("Dear ")
    assert all(clean[i] == texts[i] for i in range(5, len(texts)))


def test_languages_of_held_out_texts(spark):
    endings = {"en": "ing", "de": "ung", "fr": "eux", "es": "ado"}
    rows = [(i, " ".join(w + endings[lang] for w in made_up(30)), lang) for i, lang in enumerate(list(endings) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where(~language.held_out()))
    judged = language.predict(docs.where(language.held_out()), model).collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged)
    strange = language.predict(spark.createDataFrame([(None,), ("",), ("123 !",)], "text string"), model).collect()
    assert [(r.lang_pred, r.score) for r in strange] == [("und", 0.0)] * 3


def test_warc_records_link_and_read_back(spark, tmp_path):
    pages = [(1, "http://a.example/x", '<html lang="en"><title>A &amp; B</title><script>no</script><p>One<p>Two <a href="/y">link</a>'), (2, None, None), (2, None, None), (3, "http://[", "<!-- <p>"), (4, "u", "")]
    records = warc.build_derivatives(warc.to_responses(spark.createDataFrame(pages, "page_id long, url string, html string")))
    rows = records.collect()
    assert len(rows) == 2 * len(pages)
    about, text = (r for r in rows if r.page_id == 1)
    assert text.content == "One\nTwo link" and "title: A & B" in about.content and "outlink: http://a.example/y" in about.content
    for r in rows:
        assert r.headers["WARC-Refers-To"] == r.refers_to
        assert r.headers["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(r.content.encode()).digest()).decode()
    files = warc.write_warc(records, str(tmp_path / "warc")).collect()
    raw = b"".join(gzip.decompress((tmp_path / "warc" / f.file).read_bytes()) for f in files)
    assert raw.count(b"WARC/1.1\r\n") == len(rows) == sum(f.n_records for f in files)


@pytest.mark.parametrize("texts", [[], odd()])
def test_stages_take_odd_and_empty_tables(spark, tmp_path, texts):
    docs = frame(spark, texts)
    spark.createDataFrame([("0", " ".join(VOCABULARY[:12]))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() <= len(texts)
    for result in (passages.repeated_passages(docs), divergence.assess(docs), sanitize.find_personal(docs)):
        assert result.count() <= len(texts)
