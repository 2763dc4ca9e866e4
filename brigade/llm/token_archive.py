"""Token ids in compact files: one canonical Huffman code for the whole corpus.

Code lengths come from the counts of all ids and are limited to ``LONGEST``
bits, so that a table lookup decodes an id.  Each row of the files holds one
document: its ids' codes in one bit string, and the bit offset of every
``BLOCK``-th id, from which blocks are decoded independently.  Rows lie in
ascending doc_id order, in folders ``part=0`` and on.
"""

import json
import posixpath
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brigade.llm.ordering import bucket_bounds, bucket_of, default_buckets
from brigade.llm.words import distinct_words, gather, text_slices
from brigade.session import work_folder

LONGEST = 18  # bits of a code; enough for 2 ** 18 different ids
BLOCK = 256  # ids between two noted bit offsets
SLICE_BYTES = 8 << 20
JOINED_WORDS = 64
# The splitting rule of byte-level tokenizers without one of their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts that must stay whole: empty, with a space at either end, or with white space after a space.
WHOLE = r"^$|^ | $| [\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class ByteEncoder:
    """Ids of a byte-level BPE tokenizer, each distinct word encoded once.

    Where the tokenizer's merges are in the order of their ids, words go through
    a faster encoder of the same vocabulary.
    """

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        spec = json.loads(tokenizer)
        vocabulary, merges = spec["model"]["vocab"], spec["model"].get("merges", [])
        self.special = [t["content"] for t in spec["added_tokens"]]
        splitter = spec["pre_tokenizer"] or {}
        joined = ("".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in merges)
        ranked = all(vocabulary[m] == 256 + k for k, m in enumerate(joined))
        self.by_word = splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space") and splitter.get("use_regex", True) and not spec["normalizer"] and ranked
        if self.by_word:
            plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
            rest = [b for b in range(256) if b not in set(plain)]
            byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
            ranks = {bytes(byte[c] for c in token): k for token, k in vocabulary.items() if token not in self.special}
            self.fast = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
            self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.begins_word[[k for token, k in vocabulary.items() if token[0] == chr(256 + rest.index(32))]] = True

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and each text's count."""
        whole = pc.match_substring_regex(texts, WHOLE) if self.by_word else pa.array([True] * len(texts))
        for mark in self.special if self.by_word else ():
            whole = pc.or_(whole, pc.match_substring(texts, mark))
        alone = [np.array(e.ids, np.int64) for e in self.library.encode_batch(texts.filter(whole).to_pylist(), add_special_tokens=False)]
        words, places, rows = distinct_words(texts.filter(pc.invert(whole)))
        joined = [" " + " ".join(words[at : at + JOINED_WORDS]) for at in range(0, len(words), JOINED_WORDS)]
        coded = np.fromiter(chain.from_iterable(map(self.fast.encode_ordinary, joined)), np.int64) if joined else np.zeros(0, np.int64)
        starts = np.append(np.flatnonzero(self.begins_word[coded]), len(coded)) if joined else np.zeros(1, np.int64)
        # A text's first word has no space before it, so it has ids of its own.
        firsts, own = np.unique(places[rows[:-1]], return_inverse=True) if joined else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        opening = [self.fast.encode_ordinary(words[k]) for k in firsts]
        places = places.astype(np.int64)
        places[rows[:-1]] = len(words) + own
        lengths = np.concatenate((np.diff(starts), np.array([len(i) for i in opening], np.int64)))
        begins = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        values = np.concatenate((coded, np.fromiter(chain.from_iterable(opening), np.int64)))
        sizes = lengths[places]
        flat = gather(values, begins[places], sizes)
        counts = np.diff(np.concatenate(([0], np.cumsum(sizes)))[rows])
        if not alone:
            return flat, counts
        found = iter(np.split(flat, np.cumsum(counts)[:-1])) if len(counts) else iter(())
        alone = iter(alone)
        out = [next(alone if w else found) for w in whole.to_pylist()]
        return np.concatenate(out), np.array([len(i) for i in out], np.int64)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, ids`` of every row: its ids and the end id, as little-endian numbers of four bytes."""

    def run(batches):
        encoder = ByteEncoder(tokenizer)
        for part in chain.from_iterable(text_slices(batch, 1, SLICE_BYTES) for batch in batches):
            flat, counts = encoder.ids(part.column(1))
            ends = np.cumsum(counts)
            flat = np.insert(flat, ends, end_id).astype("<u4")
            offsets = np.concatenate(([0], ends + np.arange(1, len(ends) + 1))) * 4
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat)])
            yield pa.record_batch([part.column(0), ids.cast(pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids binary")


def id_counts(ids: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus."""

    def run(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"))
            total = np.pad(total, (0, max(0, len(own) - len(total))))
            total[: len(own)] += own
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "uses"])

    rows = ids.select("ids").mapInArrow(run, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["uses"]
    return counts


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each id's code, at most ``longest``, with the smallest total (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} different ids don't fit codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used]
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(longest):
        merged = np.concatenate((weights, packages))
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        leaves = int(single[:take].sum())
        lengths[used[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that follow from the lengths: ascending by length, then by id."""
    codes, code, before = np.zeros(len(lengths), np.int64), 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for k in order[lengths[order] > 0]:
        code <<= int(lengths[k]) - before
        before = int(lengths[k])
        codes[k] = code
        code += 1
    return codes


def pack(rows: list[np.ndarray], lengths: np.ndarray, codes: np.ndarray) -> list[tuple[bytes, np.ndarray]]:
    """For each row of ids, its codes as one bit string, and the bit offset of every block."""
    counts = np.array([len(r) for r in rows], np.int64)
    ids = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    sizes, values = lengths[ids], codes[ids]
    sums = np.concatenate(([0], np.cumsum(sizes)))
    edges = np.concatenate(([0], np.cumsum(counts)))
    row_bits = np.diff(sums[edges])
    row_bytes = np.concatenate(([0], np.cumsum((row_bits + 7) // 8)))  # every row begins a new byte
    ends = sums[1:] + np.repeat(8 * row_bytes[:-1] - sums[edges[:-1]], counts)
    bits = np.zeros(8 * int(row_bytes[-1]), np.uint8)
    for k in range(int(sizes.max(initial=0))):  # the k-th last bit of every code
        ones = np.flatnonzero(values & (1 << k))  # a code is smaller than 2 to its length
        bits[ends[ones] - 1 - k] = 1
    packed = np.packbits(bits).tobytes()
    return [
        (packed[row_bytes[r] : row_bytes[r + 1]], sums[edges[r] : edges[r + 1] : BLOCK] - sums[edges[r]]) for r in range(len(rows))
    ]


class Decoder:
    """Looks up the next ``LONGEST`` bits to find an id and the length of its code."""

    def __init__(self, lengths: np.ndarray):
        codes, used = canonical_codes(lengths), np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        fills = 1 << (LONGEST - lengths[order])
        self.ids = np.zeros(1 << LONGEST, np.uint32)
        self.sizes = np.ones(1 << LONGEST, np.uint8)
        self.ids[: fills.sum()] = np.repeat(order, fills)
        self.sizes[: fills.sum()] = np.repeat(lengths[order], fills)
        assert not len(order) or codes[order[0]] == 0

    def unpack(self, packed: list[bytes], offsets: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
        """The ids of many rows; all their blocks are decoded side by side, one id of each at a time."""
        data = np.frombuffer(b"".join(packed) + bytes(4), np.uint8).astype(np.uint32)
        row_bits = 8 * np.concatenate(([0], np.cumsum([len(p) for p in packed])))[:-1]
        blocks = np.array([len(o) for o in offsets])
        at = np.concatenate(offsets) + np.repeat(row_bits, blocks) if len(offsets) else np.zeros(0, np.int64)
        order = np.concatenate([np.arange(b) for b in blocks]) if len(blocks) else np.zeros(0, np.int64)
        left = np.minimum(np.repeat(counts, blocks) - order * BLOCK, BLOCK)
        place = np.repeat(np.cumsum(counts) - counts, blocks) + order * BLOCK
        out = np.zeros(int(counts.sum()), np.uint32)
        fullest = np.argsort(-left, kind="stable")
        at, left, place = at[fullest], left[fullest], place[fullest]
        for step in range(int(left.max(initial=0))):
            live = int(np.searchsorted(-left, -step, "left"))  # blocks with ids left come first
            here = at[:live]
            byte = here >> 3
            word = (data[byte] << 24) | (data[byte + 1] << 16) | (data[byte + 2] << 8) | data[byte + 3]
            found = (word >> (32 - LONGEST - (here & 7)).astype(np.uint32)) & np.uint32((1 << LONGEST) - 1)
            out[place[:live] + step] = self.ids[found]
            at[:live] += self.sizes[found]
        return np.split(out, np.cumsum(counts)[:-1]) if len(counts) else []


def _slices(batch: pa.RecordBatch, rows: int) -> list[pa.RecordBatch]:
    return [batch.slice(at, rows) for at in range(0, batch.num_rows, rows)]


def write_archive(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Write the ids of all texts to ``folder``: ``code`` (id, bits) and ``rows``.

    Null texts are written as empty ones: with the end id alone.  Rows without
    doc_id come first.
    """
    spark = docs.sparkSession
    plain = posixpath.join(work_folder(spark, "token-archive"), "ids")
    tokenized(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(plain)
    ids = spark.read.parquet(plain)
    lengths = code_lengths(id_counts(ids))
    codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist(), strict=True)), "id long, bits int").coalesce(1).write.parquet(posixpath.join(folder, "code"))

    def run(batches):
        for batch in chain.from_iterable(_slices(b, 500) for b in batches):
            found = [np.frombuffer(i, "<u4") for i in batch.column(1).to_pylist()]
            packed = pack(found, lengths, codes)
            columns = [pa.array([len(i) for i in found], pa.int64()), pa.array([p for p, _ in packed], pa.binary()), pa.array([o for _, o in packed], pa.list_(pa.int64()))]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_tokens", "bits", "offsets"])

    part = bucket_of(F.col("doc_id"), bucket_bounds(ids, "doc_id", default_buckets(docs)))
    rows = ids.mapInArrow(run, "doc_id long, n_tokens long, bits binary, offsets array<long>").withColumn("part", part)
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(count, "part").sortWithinPartitions("part", "doc_id").write.partitionBy("part").option("compression", "none").parquet(posixpath.join(folder, "rows"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``part, doc_id, n_tokens, ids`` of every row, decoded (ids as in ``tokenized``)."""
    return _decoded(spark, folder, "ids binary", lambda ids: pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()))


def archive_checks(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every row as read back from the files.

    ``start`` counts the ids of all rows before it in ascending doc_id order.
    """
    crc = lambda ids: pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64())
    rows = _decoded(spark, folder, "ids_crc32 long", crc)
    sizes = _stored(spark, folder).groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before, parts = 0, []
    for r in sizes.orderBy("part").collect():  # one row for each part
        parts.append((r["part"], before))
        before += r["ids"]
    own = Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    starts = spark.createDataFrame(parts, "part int, before long")
    return (
        rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(own), F.lit(0)))
        .join(F.broadcast(starts), "part")
        .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """The coded rows; the schema is declared because an empty archive holds no file to read it from."""
    columns = "part int, doc_id long, n_tokens long, bits binary, offsets array<long>"
    return spark.read.schema(columns).parquet(posixpath.join(folder, "rows")).select("part", "doc_id", "n_tokens", "bits", "offsets")


def _decoded(spark: SparkSession, folder: str, column: str, make) -> DataFrame:
    code = spark.read.parquet(posixpath.join(folder, "code")).collect()  # one row for each id in use
    lengths = np.zeros(max((r["id"] for r in code), default=0) + 1, np.int64)
    for r in code:
        lengths[r["id"]] = r["bits"]
    name = column.split()[0]

    def run(batches):
        decoder = Decoder(lengths)
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            step = max(1, int(2_000_000 * len(counts) / max(1, counts.sum())))  # rows of about two million ids
            for at in range(0, len(counts), step):
                some = batch.slice(at, step)
                offsets = [np.array(o, np.int64) for o in some.column("offsets").to_pylist()]
                ids = decoder.unpack(some.column("bits").to_pylist(), offsets, counts[at : at + step])
                yield pa.record_batch([some.column("part"), some.column("doc_id"), some.column("n_tokens"), make(ids)], ["part", "doc_id", "n_tokens", name])

    return _stored(spark, folder).mapInArrow(run, f"part int, doc_id long, n_tokens long, {column}")
