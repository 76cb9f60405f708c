"""SentencePiece BPE encoding by backtracking, and decoding.

Merging pairs one by one is replaced by a search that gives the same pieces.
A piece that ends a valid encoding of a prefix can be followed by the next
piece exactly if merging the characters of the two alone yields these two
again.  So the encoder walks through the text with the longest piece that an
Aho-Corasick automaton finds at each position, tries shorter ones where two
neighbours do not fit, and steps back where none does; a bit field remembers
positions from which no encoding goes on.

No piece of such a vocabulary holds a space after another character, so a text
is encoded as its space-led units one after the other, and each worker keeps the
ids of recent units.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Units whose ids a worker keeps; beyond that it starts anew.
KEPT_UNITS = 300_000


def pack(i: int) -> bytes:
    """An id as little-endian unsigned 32-bit integer."""
    return i.to_bytes(4, "little")


class Vocabulary:
    """Pieces, merge order and byte pieces of a BPE model with byte fallback."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.score: dict[str, float] = {}
        self.bytes = [b""] * 256
        self.surface: list[bytes] = []
        ids = {}
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = pack(i)
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif lib.is_control(i):
                self.surface.append(b"")
            elif lib.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                ids[piece], self.score[piece] = i, lib.get_score(i)
                self.surface.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("the vocabulary has pieces that go on after a space")
        self.characters = frozenset(piece for piece in ids if len(piece) == 1)
        #: The pieces that merging can reach, and their packed ids.
        self.packed = {piece: pack(i) for piece, i in ids.items() if self.merge(piece) == [piece]}
        self.automaton = ahocorasick.Automaton()
        for piece in self.packed:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, the leftmost first among equals, until none makes a piece."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            found = [score.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            best = max(found)
            if best == -math.inf:
                break
            at = found.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class _Fits(dict):
    """Whether merging two neighbouring pieces alone gives them back; known answers are kept."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= KEPT_UNITS:
            self.clear()
        fits = self[pair] = self.vocabulary.merge(pair[0] + pair[1]) == [*pair]
        return fits


class Encoder(dict):
    """Ids of texts; as a mapping, packed ids of the unit made of a space and the key."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.fits = vocabulary, _Fits(vocabulary)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_UNITS:
            self.clear()
        packed = self[word] = self.unit(SPACE + word)
        return packed

    def unit(self, text: str) -> bytes:
        """Packed ids of a unit; characters without a piece stand alone, as their bytes."""
        v = self.vocabulary
        if v.characters.issuperset(text):
            return self._search(text)
        out, known = [], 0
        for i, c in enumerate(text):
            if c not in v.characters:
                out += [self._search(text[known:i]), *(v.bytes[b] for b in c.encode())]
                known = i + 1
        return b"".join([*out, self._search(text[known:])])

    def _search(self, text: str) -> bytes:
        packed, fits, n = self.vocabulary.packed, self.fits, len(text)
        if text in packed:
            return packed[text]
        longest = [1] * (n + 1)
        for last, length in self.vocabulary.automaton.iter(text):
            longest[last - length + 1] = length  # a later match from the same start is longer
        failed = bytearray(n + 1)
        pieces: list[str] = []
        before, at, length = "", 0, longest[0]
        while at < n:
            while length:
                piece = text[at : at + length]
                if not failed[at + length] and piece in packed and (not before or fits[before, piece]):
                    break
                length -= 1
            if length:
                pieces.append(piece)
                before = piece
                at += length
                length = longest[at]
            else:
                failed[at] = 1
                if not pieces:
                    raise ValueError(f"no encoding for {text[:50]!r}")
                length = len(pieces.pop())
                at -= length
                before = pieces[-1] if pieces else ""
        return b"".join([packed[p] for p in pieces])

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text, without begin and end."""
        if not text:
            return b""
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            units = UNIT.findall(SPACE + text.replace(" ", SPACE))
            return b"".join([self[u[1:]] if u[1:2] not in ("", SPACE) else self.unit(u) for u in units])
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """The encoder of a worker process, which its tasks use in turn."""
    return Encoder(Vocabulary(model))


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    """The text of ids in UTF-8; the space that encoding puts before a text is taken off."""
    text = b"".join(map(vocabulary.surface.__getitem__, ids.tolist()))
    text = text[1:] if text[:1] == b" " else text
    try:
        text.decode()
        return text
    except UnicodeDecodeError:
        return text.decode(errors="replace").encode()


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_decode(docs: DataFrame, model_path: str | None = None, texts: bool = False) -> DataFrame:
    """Encode every text with begin and end ids, and decode the ids again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` per row, and with
    ``texts`` also ``ids`` and ``decoded``.  The digests cover the ids as
    little-endian unsigned 32-bit integers and the decoded text in UTF-8.  Null
    counts as an empty text, whose ids are begin and end.  Rows with the same
    id give a row each; other columns of ``docs`` are ignored.
    """
    with open(model_path or default_model(), "rb") as f:
        model = f.read()
    shape = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    shape += ", ids array<int>, decoded string" if texts else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model)
        vocabulary = coder.vocabulary
        begin, end = pack(vocabulary.begin), pack(vocabulary.end)
        for batch in (b.slice(at, 250) for b in batches for at in range(0, len(b), 250)):
            out: dict[str, list] = {name: [] for name in ("n", "ids_sha", "text_sha", "ids", "text")}
            for value in batch.column(1):
                packed = begin + coder.encode(value.as_py() or "") + end
                ids = np.frombuffer(packed, "<u4")
                text = decode(vocabulary, ids)
                out["n"].append(len(ids))
                out["ids_sha"].append(hashlib.sha256(packed).hexdigest())
                out["text_sha"].append(hashlib.sha256(text).hexdigest())
                if texts:
                    out["ids"].append(ids.astype(np.int32))
                    out["text"].append(text.decode())
            columns = [batch.column(0), pa.array(out["n"], pa.int64()), pa.array(out["ids_sha"], pa.string()), pa.array(out["text_sha"], pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if texts:
                columns += [pa.array(out["ids"], pa.list_(pa.int32())), pa.array(out["text"], pa.string())]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names)
            pa.default_memory_pool().release_unused()

    return docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").mapInArrow(run, shape)


def encode_documents(spark, root: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    return encode_decode(spark.read.parquet(f"{root}/documents.parquet"))
