"""Encoders agree with their tokenizer libraries, and stores give back what was written."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from barsmith.llm import subwords, tokenstore

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts: odd spacing, characters without a piece, and strings that look like special tokens.
ODD = ["", " ", "a  b", " x ", "\n\n", "▁", "a▁▁b", "日本語 😀", "<s> </s> <unk> <0x41>", "<|endoftext|>", "é" * 300, "x" * 5000, "the, the. 'the' don't!!", " " * 37 + "end", "\x00\t\r"]


def made_up(n: int) -> list[str]:
    rng = random.Random(4)
    parts = ["the", "a", " ", " ", "  ", "\n", "tion", "'s", "12", ",", "!!", "é", "日", "😀", "-"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(n)]


def frame(spark, texts):
    rows = [(i * 7 - 3, t, "clash") for i, t in enumerate([None, *texts, *texts[:3]])]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_pieces_equal_the_library(spark):
    lib = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    docs = frame(spark, ODD + made_up(200))
    found = {r.doc_id: r for r in subwords.encode_decode(docs, texts=True).collect()}
    for row in docs.collect():
        ids = lib.encode(row.text or "", add_bos=True, add_eos=True)
        got = found[row.doc_id]
        assert (got.ids, got.decoded, got.n_tokens) == (ids, lib.decode(ids), len(ids))
        assert got.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got.decoded_sha256 == hashlib.sha256(lib.decode(ids).encode()).hexdigest()


def test_store_gives_back_the_ids(spark, tmp_path):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    lib = Tokenizer.from_file(path)
    docs = frame(spark, ODD + made_up(200))
    shards = tokenstore.write_store(docs, str(tmp_path / "store"), path)
    missing = spark.createDataFrame([(10**9,), (-(10**9),), (5,), (None,)], "doc_id long")
    found = {r.doc_id: r for r in tokenstore.read_store(docs.select("doc_id").union(missing), shards, str(tmp_path / "store"), ids=True).collect()}
    start = 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*lib.encode(row.text or "", add_special_tokens=False).ids, 0]
        got = found.pop(row.doc_id)
        assert (got.start, got.n_tokens, got.ids) == (start, len(ids), ids)
        assert got.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not found


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000])
def test_key_index_is_minimal_and_perfect(n):
    keys = np.array(random.Random(n).sample(range(-(10**12), 10**12), n), np.int64)
    places, lengths = np.arange(n) * 3, np.arange(n) + 1
    index = tokenstore.KeyIndex.from_bytes(tokenstore.KeyIndex.build(keys, places, lengths).to_bytes())
    assert sorted(index.slots(keys).tolist()) == list(range(n))
    here, at, size = index.find(keys)
    assert here.all() and (at == places).all() and (size == lengths).all()
    assert index.find(np.arange(10**13, 10**13 + 1000))[0].sum() == 0


def test_empty_tables(spark, tmp_path):
    docs = frame(spark, []).limit(0)
    assert subwords.encode_decode(docs).count() == 0
    shards = tokenstore.write_store(docs, str(tmp_path / "none"), os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert tokenstore.read_store(docs, shards, str(tmp_path / "none")).count() == 0
