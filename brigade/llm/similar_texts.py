"""Texts whose word-shingle sets overlap by a given share, and their components.

The join looks for pairs with ``100 * |A and B| >= percent * |A or B|`` without
comparing all pairs:

1. Texts with one and the same shingle set count as one set from here on.
2. Shingles are put in one global order, rare ones first.  How frequent a
   shingle is comes from a count sketch over every text.
3. A set is indexed by its first shingles in that order.  Two sets that
   overlap enough share at least k of their first ``n - ceil(n * percent /
   100) + k`` shingles.  k is chosen for every set by estimated cost: where
   the first shingles are common, a longer prefix and more shared shingles
   leave fewer candidates to compare.
4. In each posting list, sets are first compared with the list's most central
   one.  Large groups of near copies become one component this way, with one
   comparison for each member.
5. Only then are pairs from different components looked for, counted and
   compared.  A link inside a component can't change the result, so these
   pairs are never made.

Comparisons use the whole shingle sets and are exact.
"""

import posixpath
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brigade.llm.components import connected
from brigade.llm.words import mix, shingle_sets, text_slices
from brigade.session import work_folder

SKETCH_BITS = 22  # counters of the frequency sketch: 4 million, 4 MB once summed
BLOCK = 1 << 14  # counters summed together
LONGER = (1, 2, 4)  # shared shingles that a set may ask for
COMPARING = 1 / 4000  # cost of one shingle in a comparison, against one row of the joined posting lists
LIST_ROWS = 4096  # posting lists estimated longer than this are split


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit id for a whole set of shingles, as a signed number."""
    return int(mix(np.array([mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)]))[0].astype(np.int64))


def text_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, set_id`` of every row; set_id is null without words."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 1):
                found = shingle_sets(part.column(1), words)
                ids = [set_id(s) if len(s) else None for s in found]
                yield pa.record_batch([part.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array(ids, pa.int64())], ["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def shingle_levels(docs: DataFrame, words: int = 5, bits: int = SKETCH_BITS) -> np.ndarray:
    """How common shingles are: a level for each of ``2 ** bits`` groups of hashes.

    Level 0 holds all that can't be told from rare ones; every further four
    levels double the count.  Each task counts its own shingles, the counts are
    summed by block on the executors, and only the levels reach the driver.
    """
    blocks = max(1, (1 << bits) // BLOCK)
    width = (1 << bits) // blocks

    def count(batches):
        counts = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for part in text_slices(batch, 0):
                found = [s for s in shingle_sets(part.column(0), words) if len(s)]
                if found:
                    np.add.at(counts, (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), 1)
        packed = [zlib.compress(c.tobytes(), 1) for c in counts.reshape(blocks, width)]
        yield pa.record_batch([pa.array(range(blocks), pa.int32()), pa.array(packed, pa.binary())], ["block", "counts"])

    def level(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = sums.setdefault(block, np.zeros(width, np.int64))
                own += np.frombuffer(zlib.decompress(packed.as_py()), np.uint32)
        for block, own in sums.items():
            usual = np.median(own)
            above = np.maximum(own - usual - 4 * np.sqrt(usual) - 2, 0)
            levels = np.minimum(np.ceil(4 * np.log2(1 + above)), 255).astype(np.uint8)
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([levels.tobytes()], pa.binary())], ["block", "levels"])

    counted = docs.select("text").mapInArrow(count, "block int, counts binary").repartition(min(blocks, 64), "block")
    rows = counted.mapInArrow(level, "block int, levels binary").collect()
    if not rows:
        return np.zeros(1 << bits, np.uint8)
    return np.concatenate([np.frombuffer(r["levels"], np.uint8) for r in sorted(rows, key=lambda r: r["block"])])


def prefix(shingles: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A set's first shingles in the global order, their levels, and how many a partner must share.

    The expected work of asking for k shared shingles is the length of the
    posting lists of the prefix, plus one comparison for each partner; by
    Markov's inequality no more than (list lengths / k) partners share k.
    """
    n = len(shingles)
    own = levels[(shingles >> np.uint64(64 - int(len(levels)).bit_length() + 1)).astype(np.int64)]
    order = np.argsort(own, kind="stable")  # ties by hash, in which the set is sorted
    least = n - (n * percent + 99) // 100
    choices = [k for k in LONGER if least + k <= n]
    lists = np.cumsum(np.exp2(own[order[: least + choices[-1]]] / 4.0) - 1)
    cost = [lists[least + k - 1] * (1 + COMPARING * n / k) + k for k in choices]
    k = choices[int(np.argmin(cost))]
    first = order[: least + k]
    return shingles[first], own[first], k


def postings(docs: DataFrame, levels: np.ndarray, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each set and shingle of its prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    names = ["token", "salt", "set_id", "place", "n", "need"]

    def run(batches):
        levels, seen = shared.value, set()
        for batch in batches:
            for part in text_slices(batch, 0):
                columns = [[] for _ in names]
                for shingles in shingle_sets(part.column(0), words):
                    if not len(shingles) or (own := set_id(shingles)) in seen:
                        continue
                    seen.add(own)
                    tokens, common, need = prefix(shingles, levels, percent)
                    size = len(tokens)
                    parts = np.ceil(np.exp2(common / 4.0) / LIST_ROWS).astype(np.int64)
                    for column, values in zip(
                        columns,
                        (tokens.astype(np.int64), np.where(parts > 1, 1 + (own % parts), 0), np.full(size, own), np.arange(size), np.full(size, len(shingles)), np.full(size, need)),
                        strict=True,
                    ):
                        column.append(values)
                if columns[0]:
                    arrays = [pa.array(np.concatenate(c), pa.int64() if name in ("token", "set_id") else pa.int32()) for name, c in zip(names, columns, strict=True)]
                    yield pa.record_batch(arrays, names)

    return docs.select("text").mapInArrow(run, "token long, salt int, set_id long, place int, n int, need int")


def linked(pairs: DataFrame, texts: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The pairs ``a, b`` of sets whose texts overlap enough, compared in full."""

    def run(batches):
        last: tuple = (None, None)
        for batch in batches:
            for part in text_slices(batch, 2):
                lefts = shingle_sets(part.column(2), words)
                keep = []
                for row, (left, b) in enumerate(zip(lefts, part.column(1).to_pylist(), strict=True)):
                    if last[0] != b:  # rows come sorted by b, so that a central set is read once
                        last = (b, shingle_sets(part.column(3).slice(row, 1), words)[0])
                    both = len(np.intersect1d(left, last[1], assume_unique=True))
                    if 100 * both >= percent * (len(left) + len(last[1]) - both):
                        keep.append(row)
                yield part.take(pa.array(keep, pa.int32())).select([0, 1])

    rows = (
        pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return rows.mapInArrow(run, "a long, b long")


def may_match(percent: int) -> Column:
    """Whether a shingle that x and y share can be one of those that prove them similar.

    Two sets of given sizes must overlap by a certain number of shingles, and
    then share k of their first ``n - overlap + k``.  Shared shingles further
    back are left out, so that sets that differ too much never meet.
    """
    overlap = F.ceil((F.col("x.n") + F.col("y.n")) * percent / (100 + percent) - 1e-9)
    k = F.least("x.need", "y.need")
    return (F.col("x.place") < F.col("x.n") - overlap + k) & (F.col("y.place") < F.col("y.n") - overlap + k)


def similar_components(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Each text's component under the links between overlapping shingle sets.

    ``docs`` needs the columns doc_id and text; others are ignored.  Returns
    one row for each row of ``docs``: ``doc_id, n_shingles`` (size of its set)
    and ``component_id`` (smallest doc_id reachable by links, itself
    included).  Texts that are null, empty or without words have no shingles
    and are their own component.  Repeated rows are in one component; a row
    without doc_id is placed in its component but never names it.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "similar-texts")
    at = lambda name: posixpath.join(folder, name)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(at(name))
        return spark.read.parquet(at(name))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(text_sets(docs, words), "sets")
    levels = shingle_levels(docs, words)

    one_list = Window.partitionBy("token", "salt")
    lists = (
        postings(docs, levels, words, percent)
        .withColumns({"low": F.min("set_id").over(one_list), "high": F.max("set_id").over(one_list), "hub": F.min(F.struct("place", "set_id")).over(one_list)})
        .where("low < high or salt > 0")
        .select("token", "set_id", "place", "n", "need", F.col("hub.set_id").alias("hub"))
    )
    lists = stored(lists, "lists")
    wanted = lists.select("set_id").distinct()
    texts = stored(_texts_of(docs, wanted, words), "texts")

    # Each set against the central set with which it shares most of its prefix.
    central = (
        lists.where("set_id <> hub").groupBy("set_id", "hub").count().groupBy("set_id").agg(F.max(F.struct("count", "hub")).alias("best")).select(F.col("set_id").alias("a"), F.col("best.hub").alias("b"))
    )
    roots = connected(spark, linked(central, texts, words, percent), at("central"))

    # What is left: posting lists that still hold more than one component.
    one_token = Window.partitionBy("token")
    mixed = (
        lists.select("token", "set_id", "place", "n", "need")
        .distinct()
        .join(roots, F.col("set_id") == F.col("node"), "left")
        .select("token", "set_id", "place", "n", "need", F.coalesce("root", "set_id").alias("root"))
        .withColumns({"low": F.min("root").over(one_token), "high": F.max("root").over(one_token)})
        .where("low < high")
        .drop("low", "high")
    )
    mixed = stored(mixed, "mixed")
    pairs = (
        mixed.alias("x")
        .join(mixed.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.root") != F.col("y.root")) & may_match(percent))
        .groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least("x.need", "y.need")).alias("need"))
        .where("shared >= need")
        .select("a", "b")
    )
    more = linked(pairs, texts, words, percent)
    known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    final = connected(spark, known.unionByName(more), at("all"))

    joined = sets.join(final, F.col("set_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    names = joined.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return joined.join(names, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _texts_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_id, text`` with one text for each wanted set."""

    def run(batches):
        seen = set()
        for batch in batches:
            for part in text_slices(batch, 0):
                ids = [set_id(s) if len(s) else None for s in shingle_sets(part.column(0), words)]
                fresh = [k for k, own in enumerate(ids) if own is not None and own not in seen and not seen.add(own)]
                yield pa.record_batch([pa.array([ids[k] for k in fresh], pa.int64()), part.column(0).take(pa.array(fresh, pa.int32()))], ["set_id", "text"])

    found = docs.select("text").mapInArrow(run, "set_id long, text string")
    return found.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("text").alias("text"))
