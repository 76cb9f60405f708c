"""Token ids as raw binary shards with an index for keyed access.

A store is a folder of shard pairs in ascending key order.  ``<name>.ids``
holds the token ids of the shard's documents one after the other, as
little-endian unsigned integers of 16 or 32 bits, each document ended by the
end id.  ``<name>.idx`` maps a document key to its place: a minimal perfect
hash gives every key of the shard a slot of its own, and the slot holds a
fingerprint of the key, the place of its first id and the number of its ids.
A lookup reads a few words of the index, however large the shard is, and a key
that the shard lacks is told apart by its fingerprint.

The hash is built in levels.  On each level the remaining keys are hashed into
a bit field twice as large as their number; keys that meet no other set their
bit, the rest go on to the next level.  The slot of a key is the number of bits
set before its own.

Index layout, all little-endian: magic ``MPH1``, unsigned 32-bit number of
levels, one 64-bit size in bits for each level, the number of keys (64 bits);
then the bits of all levels (padded to 64 bits each), the number of bits set
before each 64-bit word (32 bits each), and the slots' fingerprints (32 bits),
places (64 bits) and lengths (64 bits).
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.texts import mix
from barsmith.session import materialize, scratch_path

MAGIC = b"MPH1"
#: Words whose ids a worker keeps; beyond that it starts anew.
KEPT_WORDS = 1_500_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_LOOSE_SPACE = re.compile(r" (?:\s|$)")


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys with a record for each."""

    def __init__(self, sizes, bits, ranks, prints, places, lengths):
        self.sizes, self.bits, self.ranks = sizes, bits, ranks
        self.prints, self.places, self.lengths = prints, places, lengths

    @classmethod
    def build(cls, keys: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> KeyIndex:
        sizes, fields, left = [], [], keys
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            at = (_hash(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            fields.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[at]]
        bits = np.concatenate(fields).view("<u8") if fields else np.zeros(0, "<u8")
        counts = np.bitwise_count(bits).astype(np.int64)
        index = cls(np.array(sizes, "<u8"), bits, (np.cumsum(counts) - counts).astype("<u4"), *(np.zeros(len(keys), t) for t in ("<u4", "<u8", "<u8")))
        slots = index.slots(keys)
        index.prints[slots], index.places[slots], index.lengths[slots] = _fingerprints(keys), places, lengths
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 where no level has the key's bit."""
        slots, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = (_hash(keys[open_], level) % np.uint64(size)).astype(np.int64) + base
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[open_[hit]] = (self.ranks[at >> 6] + below)[hit]
            open_, base = open_[~hit], base + size
        return slots

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each key is here, the place of its first id, and the number of its ids."""
        slots = self.slots(keys)
        here = slots >= 0
        if len(self.prints):
            here &= self.prints[slots] == _fingerprints(keys)
        slots = np.where(here, slots, 0)
        return here, *(np.where(here, x[slots] if len(x) else 0, 0).astype(np.int64) for x in (self.places, self.lengths))

    def to_bytes(self) -> bytes:
        head = MAGIC + struct.pack("<I", len(self.sizes)) + self.sizes.tobytes() + struct.pack("<Q", len(self.prints))
        return b"".join([head, *(x.tobytes() for x in (self.bits, self.ranks, self.prints, self.places, self.lengths))])

    @classmethod
    def from_bytes(cls, raw: bytes) -> KeyIndex:
        if raw[:4] != MAGIC:
            raise ValueError("not a key index")
        (levels,), at = struct.unpack_from("<I", raw, 4), 8
        sizes = np.frombuffer(raw, "<u8", levels, at)
        (n,) = struct.unpack_from("<Q", raw, at := at + 8 * levels)
        at, words, parts = at + 8, int(sizes.sum()) // 64, []
        for kind, count in (("<u8", words), ("<u4", words), ("<u4", n), ("<u8", n), ("<u8", n)):
            parts.append(np.frombuffer(raw, kind, count, at))
            at += parts[-1].nbytes
        return cls(sizes, *parts)


class WordEncoder(dict):
    """Packed ids of texts; as a mapping, of the word made of a space and the key.

    The tokenizer splits a text before every single space that a visible
    character follows, so words can be encoded one by one and their ids kept.
    Texts with other spacing, or with a special token in them, are encoded whole.
    """

    def __init__(self, model: str, dtype: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.packed = [x.tobytes() for x in np.arange(self.tokenizer.get_vocab_size(), dtype=dtype)]
        self.bare: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def without_space(self, part: str) -> bytes:
        """Ids of a part that stands after a line end or letters."""
        if part not in self.bare:
            self.bare[part] = self.whole(part)
        return self.bare[part]

    def __missing__(self, word: str) -> bytes:
        if len(self) + len(self.bare) >= KEPT_WORDS:
            self.clear()
            self.bare.clear()
        # The tokenizer also splits at a line end between visible characters,
        # and between letters and the marks after them.
        before, line_end, after = word.partition("\n")
        letters = word.rstrip(MARKS)
        if line_end and before and after and not before[-1].isspace() and not after[0].isspace():
            ids = self[before] + self.without_space("\n") + self.line(after)
        elif letters != word and letters.isalpha():
            ids = self[letters] + self.without_space(word[len(letters) :])
        else:
            ids = self.whole(" " + word)
        self[word] = ids
        return ids

    def line(self, text: str) -> bytes:
        """Ids of the first word of a line."""
        letters = text.rstrip(MARKS)
        if letters != text and letters.isalpha():
            return self.without_space(letters) + self.without_space(text[len(letters) :])
        return self.without_space(text)

    def encode(self, text: str) -> bytes:
        if _LOOSE_SPACE.search(text) or any(token in text for token in self.special):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def word_encoder(model: str, dtype: str) -> WordEncoder:
    """The encoder of a worker process, which its tasks use in turn."""
    return WordEncoder(model, dtype)


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and folder of a store, for local paths and the URIs that Arrow can open."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":/" in path else "file://" + os.path.abspath(path))


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order to shards below ``path``.

    Returns the list of shards: ``shard, first_id, last_id, n_docs, n_tokens,
    start``, where ``start`` counts the ids of all shards before it.  Each task
    writes files under new names and reports them when they are complete, so a
    repeated task leaves an unlisted file at worst.  Null counts as an empty
    text; keys must be distinct and not null.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = f.read()
    dtype = "<u2" if Tokenizer.from_str(model).get_vocab_size() <= 1 << 16 else "<u4"
    end = np.array([end_id], dtype).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = open_store(path)
        name, keys, sizes, out = uuid.uuid4().hex, [], [], None
        encoder = word_encoder(model, dtype)
        for batch in batches:
            if out is None and len(batch):
                fs.create_dir(folder, recursive=True)
                out = fs.open_output_stream(f"{folder}/{name}.ids", compression=None)
            keys += batch.column(0).to_pylist()
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "") + end
                sizes.append(len(ids) // len(end))
                out.write(ids)
        if out is None:
            return
        out.close()
        lengths = np.array(sizes, np.int64)
        if len(set(keys)) < len(keys):
            raise ValueError("document keys must be distinct")
        with fs.open_output_stream(f"{folder}/{name}.idx", compression=None) as f:
            f.write(KeyIndex.build(np.array(keys, np.int64), np.cumsum(lengths) - lengths, lengths).to_bytes())
        yield pa.RecordBatch.from_pylist([{"shard": name, "first_id": keys[0], "last_id": keys[-1], "n_docs": len(keys), "n_tokens": int(lengths.sum())}])

    shards = materialize(
        docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "shard string, first_id long, last_id long, n_docs long, n_tokens long")
    )
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_store(keys: DataFrame, shards: DataFrame, path: str, ids: bool = False) -> DataFrame:
    """Look up documents by key in a store.

    ``keys`` has the column ``doc_id``.  Returns ``doc_id, start, n_tokens,
    ids_crc32`` for every key that the store has, and the ``ids`` themselves if
    asked for; ``start`` counts the ids of all documents before it.
    """
    ranges = sorted((r.first_id, r.last_id, r.shard, r.start) for r in shards.collect())  # a row per shard
    firsts = np.array([r[0] for r in ranges], np.int64)
    shape = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if ids else "")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = open_store(path)
        opened: tuple = (None, None, None)
        for batch in batches:
            wanted = batch.column(0).drop_null().to_numpy(zero_copy_only=False)
            shard_of = np.searchsorted(firsts, wanted, side="right") - 1
            for i in np.unique(shard_of[shard_of >= 0]).tolist():
                _, _, name, base = ranges[i]
                if opened[0] != name:
                    with fs.open_input_file(f"{folder}/{name}.idx") as f:
                        index = KeyIndex.from_bytes(f.read())
                    opened = name, index, fs.open_input_file(f"{folder}/{name}.ids")
                _, index, payload = opened
                width = payload.size() // max(int(index.lengths.sum()), 1)
                mine = wanted[shard_of == i]
                here, places, lengths = index.find(mine)
                rows = []
                for key, place, length in zip(mine[here].tolist(), places[here].tolist(), lengths[here].tolist()):
                    found = np.frombuffer(payload.read_at(length * width, place * width), f"<u{width}").astype("<u4")
                    rows.append((key, base + place, length, zlib.crc32(found), *([found.astype(np.int64)] if ids else [])))
                if rows:
                    kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * ids
                    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * ids
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    wanted = keys.selectExpr("cast(doc_id as long) as doc_id").repartitionByRange(max(len(ranges), 1), "doc_id")  # keys are small, payloads are not
    return wanted.sortWithinPartitions("doc_id").mapInArrow(look_up, shape)


def store_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into a new store, then look every document up in it."""
    docs, path = spark.read.parquet(f"{root}/documents.parquet"), scratch_path(spark, "token-store")
    shards = write_store(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_store(docs, shards, path)
