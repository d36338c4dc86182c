"""SentencePiece encoding that keeps, for every piece, its place in the original text.

A text is normalised by the longest prefixes that the model's compiled
character map holds, and each normalised byte remembers which source bytes it
came from.  The normalised text is then cut where no piece of the vocabulary
can reach across (before a run of spaces, around a line break), so that each
segment is encoded once per task and looked up afterwards; a piece's length in
normalised bytes gives its source span through the alignment.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerlake.llm.batches import map_texts

SPACE = "▁"  # stands for a space inside pieces
#: Segments that a task remembers from one batch to the next.
REMEMBERED = 600_000


def read_model(path: str) -> bytes:
    """The serialised model; small, and sent along with the tasks that need it."""
    with open(path, "rb") as f:
        return f.read()


class CharacterMap:
    """Longest-prefix replacement by a compiled character map.

    The map is a 32-bit size, a double-array trie of 32-bit units over UTF-8
    bytes, and the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix at ``at`` and its replacement."""
        if not self.units:
            return None

        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        node, found = children(self.units[0]), None
        for i in range(at, len(source)):
            node ^= source[i]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != source[i]:
                break
            node ^= children(unit)
            if unit & 0x100:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.replacements[start:self.replacements.index(b"\0", start)]


class PieceEncoder:
    """Encodes and decodes as the sentencepiece library does with this model, with source spans."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("only models that mark spaces at the start of pieces are supported")
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self.dummy_prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        own = [p.piece for p in proto.pieces if p.type == p.USER_DEFINED]
        if own:
            raise ValueError("models with user-defined pieces are not supported")
        self.identity = not rules.precompiled_charsmap and not self.squeeze
        # The same vocabulary over text that is normalised already.
        rules.precompiled_charsmap, rules.name = b"", "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        texts = [p.piece for p in proto.pieces if p.type == p.NORMAL]
        self.cuts = not any("\n" in t or SPACE in t.lstrip(SPACE) for t in texts)
        self.unknown = self.library.unk_id()
        self.n_bytes = np.array([1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode())
                                 for p in proto.pieces], "i4")

    def keys(self, text: str) -> list[str]:
        """Independent segments of a text that follows a space.

        A key beginning with a line break stands for itself, any other for the
        key after one space.
        """
        if not self.cuts:
            return [text]
        if "  " in text or text[:1] == " ":
            return [k[1:] if k[0] == " " else k for k in re.findall(r" +[^ \n]*|\n[^ \n]*", " " + text)]
        return text.replace("\n", " \n").split(" ")

    def segments(self, keys: list[str]) -> list[list[int]]:
        """Piece ids of each key, encoded in one call."""
        return self.plain.encode([k if k[:1] == "\n" and self.cuts else " " + k for k in keys], num_threads=1)

    def normalise(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """Normalised text, and for each of its bytes the start and end of the source bytes it stands for."""
        source, out, starts, ends, at = text.encode(), bytearray(), [], [], 0
        space = not self.dummy_prefix and self.squeeze
        if self.dummy_prefix:
            out += b" "
            starts.append(0)
            ends.append(0)
            space = self.squeeze
        while at < len(source):
            size, new = self.characters.longest(source, at) or (0, b"")
            if not size:
                first = source[at]
                size = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                new = source[at:at + size]
            new = new.replace(SPACE.encode(), b" ")
            if self.squeeze and space:
                new = new.lstrip(b" ")
            if new:
                out += new
                starts += [at] * len(new)
                ends += [at + size] * len(new)
                space = self.squeeze and new.endswith(b" ")
            at += size
        if self.squeeze:
            kept = len(out.rstrip(b" "))
            del out[kept:], starts[kept:], ends[kept:]
        return out.decode(), np.array(starts, "i4"), np.array(ends, "i4")

    def prepare(self, text: str) -> tuple[list[str] | None, str, tuple | None]:
        """Keys of a text, its normalised form and the alignment (None: the text itself).

        No keys (None) means that the normalised text has to be encoded whole.
        """
        if not text:
            return [], "", None
        if self.identity and self.dummy_prefix and SPACE not in text:
            return self.keys(text), text, None
        normal, first, last = self.normalise(text)
        keys = self.keys(normal[1:]) if normal[:1] == " " else None if normal else []
        return keys, normal, (first, last)

    def place(self, ids: np.ndarray, normal: str, alignment: tuple | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a prepared text with the start and end of each piece in the text's UTF-8 bytes."""
        if not len(ids):
            return ids, ids, ids
        sizes = self.n_bytes[ids]
        if (ids == self.unknown).any():  # its length depends on the text
            whole = self.plain.encode(normal if alignment else " " + normal, out_type="immutable_proto")
            ids = np.array([p.id for p in whole.pieces], "i4")
            sizes = np.array([len(p.surface.encode()) for p in whole.pieces], "i4")
        ends = np.cumsum(sizes, dtype="i4")
        starts = ends - sizes
        if alignment is None:  # the space put before the text is not in the source
            return ids, np.maximum(starts - 1, 0), ends - 1
        first, last = alignment
        return ids, first[starts], last[np.maximum(ends - 1, starts)]


class Remembered(dict):
    """Something made of each key's ids, computed once per task for all keys that are new in a batch.

    ``lasting`` entries are there from the beginning and are never forgotten.
    """

    def __init__(self, encoder: PieceEncoder, make, lasting: dict | None = None):
        super().__init__(lasting or {})
        self.encoder, self.make, self.lasting = encoder, make, lasting or {}

    def learn(self, lists) -> None:
        """Make sure that all keys of these lists can be looked up."""
        if len(self) > REMEMBERED + len(self.lasting):
            self.clear()
            self.update(self.lasting)
        new = list(set().union(*lists) - self.keys())
        self.update(zip(new, map(self.make, self.encoder.segments(new))))


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def encode_texts(encoder: PieceEncoder, ids_of: Remembered, texts: list) -> list[tuple]:
    """``(ids, starts, ends)`` of each text."""
    prepared = [encoder.prepare(t) for t in texts]
    ids_of.learn(k for k, _, _ in prepared if k)
    return [encoder.place(np.frombuffer(packed(encoder.plain.encode(normal)) if keys is None
                                        else b"".join(map(ids_of.__getitem__, keys)), "i4"), normal, alignment)
            for keys, normal, alignment in prepared]


def encode_documents(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of every document: ``doc_id, ids, starts, ends, decoded``.

    ``ids`` are those of the sentencepiece library without begin or end ids,
    ``starts`` and ``ends`` the bytes of the UTF-8 text that each piece covers
    (end exclusive), ``decoded`` what the library makes of the ids again.  A
    null or empty text has empty lists and an empty decoded text.  Repeated rows
    and null ids are kept as they are.
    """

    def begin():
        encoder = PieceEncoder(model)
        ids_of, decode = Remembered(encoder, packed), encoder.library.decode

        def work(texts):
            found = encode_texts(encoder, ids_of, texts)
            bounds = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x))) for x in zip(*found)]
            return [*lists, [decode(f[0].tolist()) if len(f[0]) else "" for f in found]]

        return work

    return map_texts(docs, [doc_id], text, "ids array<int>, starts array<int>, ends array<int>, decoded string", begin)
