"""SentencePiece encoding that keeps each piece's place in the original text.

A text is first normalised as the model says: the longest key of its compiled
character map that fits is replaced, white space is folded and escaped, and
for every normalised byte the original byte it came from is noted.  The pieces
are found on that text, and their ends are carried back to original bytes.
"""

import hashlib
import re
import struct
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from brigade.llm.words import distinct_words, gather, text_slices

SPACE = "▁"  # how a model writes a space
SLICE_BYTES = 8 << 20  # text whose words are encoded together
JOINED_WORDS = 64  # distinct words encoded in one call


class CharacterMap:
    """The compiled character map of a model: longest-prefix replacements.

    It is a double-array trie (32-bit units) followed by the replacements,
    each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        self.replacements: dict[str, str] = {}
        if compiled:
            size = struct.unpack_from("<I", compiled)[0]
            units = np.frombuffer(compiled, "<u4", size // 4, 4)
            values = compiled[4 + size :]
            self._collect(units, values)
        self.longest = max(map(len, self.replacements), default=0)
        firsts = "".join(sorted({k[0] for k in self.replacements}))
        self.first = re.compile(f"[{re.escape(firsts)}]") if firsts else None

    def _collect(self, units: np.ndarray, values: bytes) -> None:
        labels = np.arange(1, 256, dtype=np.uint32)
        stack = [(0, b"")]
        while stack:
            node, key = stack.pop()
            unit = int(units[node])
            base = node ^ ((unit >> 10) << ((unit & 512) >> 6))
            if key and unit & 256:
                start = int(units[base]) & 0x7FFFFFFF
                self.replacements[key.decode()] = values[start : values.index(b"\0", start)].decode()
            below = base ^ labels.astype(np.int64)
            fits = below < len(units)
            fits[fits] = (units[below[fits]] & np.uint32(0x800000FF)) == labels[fits]
            stack += [(int(base ^ label), key + bytes([label])) for label in labels[fits].tolist()]

    def apply(self, text: str) -> list[tuple[str, str]]:
        """The text as (original, normalised) stretches; unchanged ones are the same twice."""
        if not self.first:
            return [(text, text)]
        out, kept, at = [], 0, 0
        while found := self.first.search(text, at):
            at = found.start()
            for size in range(min(self.longest, len(text) - at), 0, -1):
                key = text[at : at + size]
                if key in self.replacements:
                    if at > kept:
                        out.append((text[kept:at], text[kept:at]))
                    out.append((key, self.replacements[key]))
                    at = kept = at + size
                    break
            else:
                at += 1
        return [*out, (text[kept:], text[kept:])] if kept < len(text) else out


class PieceEncoder:
    """A SentencePiece model that returns ids and original byte ends of pieces."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        pieces = [p.piece for p in proto.pieces]
        size = [1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces]
        self.sizes = np.array(size, np.int64)  # in normalised bytes
        self.plain_sizes = np.array([1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces], np.int64)
        self.unknown = proto.trainer_spec.unk_id
        # Texts may be encoded word by word if the map is empty and no piece goes on past a word's end.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        own = any(p.type == p.USER_DEFINED for p in proto.pieces)
        has_bytes = any(p.type == p.BYTE for p in proto.pieces)
        rules = self.rules
        self.by_word = (
            not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
            and not proto.trainer_spec.treat_whitespace_as_suffix and proto.trainer_spec.model_type == proto.trainer_spec.BPE and has_bytes and not crossing and not own
        )
        self.begins_word = np.array([p.startswith(SPACE) for p in pieces])

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The library's ids of every text; no text may be null.

        Texts share most of their words, so where the model allows it, each
        distinct word is encoded once for all the texts.
        """
        whole = pc.match_substring_regex(texts, f"^$|^ | $|  |{SPACE}") if self.by_word else pa.array([True] * len(texts))
        alone = [np.array(self.library.encode(t), np.int32) for t in texts.filter(whole).to_pylist()]
        words, places, rows = distinct_words(texts.filter(pc.invert(whole)))
        joined = [" ".join(words[at : at + JOINED_WORDS]) for at in range(0, len(words), JOINED_WORDS)]
        ids = np.fromiter(chain.from_iterable(self.library.encode(joined, num_threads=1)), np.int32) if joined else np.zeros(0, np.int32)
        starts = np.append(np.flatnonzero(self.begins_word[ids]), len(ids))  # every word has a space before it
        sizes = np.diff(starts)[places]
        found = np.split(gather(ids, starts[places], sizes), np.append(0, np.cumsum(sizes))[rows[1:-1]]) if words else []
        alone, found = iter(alone), iter(found)
        return [next(alone if w else found) for w in whole.to_pylist()]

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Where each piece ends in the text's UTF-8 bytes; a piece starts where the one before ends."""
        if not len(ids):
            return np.zeros(0, np.int64)
        if self.by_word and SPACE not in text:
            ends = np.cumsum(self.plain_sizes[ids]) - 1  # the space that the model added has no bytes
            return np.maximum(ends, 0)
        normal, origin = self.normalised(text)
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():  # an unknown piece's length is that of its text
            surfaces = self.library.encode(text, out_type=str)
            sizes = np.array([len(s.encode()) if k == self.unknown else n for s, k, n in zip(surfaces, ids.tolist(), sizes.tolist(), strict=True)])
        return origin[np.minimum(np.cumsum(sizes), len(normal))]

    def normalised(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each (and the end) the original byte where it begins."""
        out: list[bytes] = []
        origin: list[int] = []
        at = 0
        for before, after in self.map.apply(text):
            for k, letter in enumerate(after):
                raw = (SPACE if letter == " " and self.rules.escape_whitespaces else letter).encode()
                start = at + (len(before[:k].encode()) if before == after else 0)
                out.append(raw)
                origin += [start] * len(raw)
            at += len(before.encode())
        space = SPACE.encode()
        if self.rules.remove_extra_whitespaces:
            kept = [k for k, raw in enumerate(out) if raw != space or (k and out[k - 1] != space)]
            while kept and out[kept[-1]] == space:
                kept.pop()
            places = np.cumsum([0, *map(len, out)])
            at = origin[places[kept[-1] + 1]] if kept and kept[-1] + 1 < len(out) else at
            origin = [o for k in kept for o in origin[places[k] : places[k + 1]]]
            out = [out[k] for k in kept]
        if self.rules.add_dummy_prefix and out:
            out.insert(0, space)
            origin = [0] * len(space) + origin
        return b"".join(out), np.array([*origin, at], np.int64)


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel with the job, so that executors need no copy."""
    with open(path, "rb") as file:
        return file.read()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, ends`` of every row: piece ids, and where each piece ends in the text's bytes.

    Null texts are read as empty and have no pieces.
    """

    def run(batches):
        encoder = PieceEncoder(model)
        for part in chain.from_iterable(text_slices(batch, 1, SLICE_BYTES) for batch in batches):
            ids = encoder.ids(part.column(1))
            ends = [encoder.ends(t, i) for t, i in zip(part.column(1).to_pylist(), ids, strict=True)]
            yield pa.record_batch([part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int64()))], ["doc_id", "ids", "ends"])

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>, ends array<long>")


def round_trips(docs: DataFrame, model: bytes) -> DataFrame:
    """Digests of every row's ids and of the text decoded from them.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` and ``covered_bytes``, the original bytes that
    the pieces span.  The ids and texts themselves stay in their task.
    """

    def run(batches):
        encoder = PieceEncoder(model)
        decimal = [str(k) for k in range(encoder.library.get_piece_size())]
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for part in chain.from_iterable(text_slices(batch, 1, SLICE_BYTES) for batch in batches):
            rows = []
            for text, found in zip(part.column(1).to_pylist(), encoder.ids(part.column(1)), strict=True):
                ends, ids = encoder.ends(text, found), found.tolist()
                rows.append((len(ids), sha(",".join([decimal[k] for k in ids])), sha(encoder.library.decode(ids) if ids else ""), int(ends[-1]) if ids else 0))
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([part.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
