"""Finding benchmark items in documents, also with other numbers, names or units.

Both sides are turned into templates: numbers, units after numbers and names
become placeholders.  Windows of template words are hashed
and joined.  Where windows line up, the words behind the placeholders are
compared: one benchmark value must stand for one value in the document
throughout, as it does in a copied question with new numbers.
"""

import posixpath

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brigade.llm.columns import let
from brigade.session import work_folder

WINDOW = 8  # template words hashed together
LEAST_PLAIN = 5  # words of a window that are no placeholders
LEAST_SHARE = 0.6  # of an item's words that its windows in a document must span, or else
LEAST_RUN = 13  # words of it without placeholders
NEAR = 4  # words put in or left out between two parts of one copy, at most
BROADCAST_ROWS = 1_000_000  # of item windows or of matched texts' digests sent to every executor at most: about 80 MB
NUMBER, UNIT, NAME = PLACEHOLDERS = ("\x01", "\x02", "\x03")  # taken out of texts beforehand
# Words that begin sentences with a capital and are no names.
OPENERS = (
    "A An The This That These Those There Here It Its He She They We You I His Her Their Our Your My Each Every All Both Some Any Many Most No None One Two Three "
    "If When While After Before Then Now Next Once Until Since Because So But And Or As At By For From In Into Of On Out Over To Under With Without During Between "
    "How What Which Who Whom Whose Why Where Is Are Was Were Do Does Did Has Have Had Can Could Will Would Should Find Give Given Let Suppose Assume Calculate Determine Not"
)
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs day days week weeks month months year years "
    "second seconds minute minutes hour hours meter meters metre metres mile miles inch inches foot feet gram grams "
    "kilogram kilograms kilometer kilometers kilometre kilometres liter liters litre litres pound pounds ounce ounces "
    "dollar dollars euro euros cent cents percent degree degrees"
)
LETTER = r"[\p{L}\p{N}\x01-\x03]"
MARK = r"[^\p{L}\p{N}\s\x01-\x03]"


def words_of(text: Column) -> Column:
    """Text between white space; empty for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


# The patterns below begin by looking at one character, which spares most places the rest.
def bare(text: Column) -> Column:
    """Lower case without the punctuation around words; a word of punctuation alone stays."""
    return F.regexp_replace(F.lower(text), rf"(?={MARK})(?:(?<={LETTER}){MARK}+(?!\S)|(?<!\S){MARK}+(?={LETTER}))", "")


def template(text: Column) -> Column:
    """The text with placeholders, as many words as before.

    Numbers, units after them and capitalised words are replaced, also where a
    sentence begins, unless they are usual openers.  Other words are in lower
    case and lose the punctuation around them.
    """
    own = F.translate(F.coalesce(text, F.lit("")), "".join(PLACEHOLDERS), "???")
    numbers = F.regexp_replace(own, r"(?=[^\p{L}\s])(?<!\S)[^\p{L}\s]*\d[^\p{L}\s]*(?!\S)", NUMBER)
    units = F.regexp_replace(numbers, rf"(?<={NUMBER}\s)(?:{UNITS.replace(' ', '|')})(?![\p{{L}}\p{{N}}])", UNIT)
    names = F.regexp_replace(units, rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}'-])(?!(?:{OPENERS.replace(' ', '|')})(?![\p{{L}}'-]))\p{{Lu}}[\p{{L}}'-]*", NAME)
    return bare(names)


def window_hashes(words: Column, size: int = WINDOW) -> Column:
    """For every word a hash of the ``size`` words from there on; fewer at the text's end."""

    def joined(hashes: Column, apart: int) -> Column:
        return let(hashes, lambda all_: F.transform(all_, lambda own, at: F.xxhash64(own, F.get(all_, at + apart))))

    single = F.transform(words, lambda w: F.xxhash64(w))
    if size == WINDOW:  # pairs, pairs of pairs, and so on
        return joined(joined(joined(single, 1), 2), 4)
    return let(single, lambda all_: F.transform(all_, lambda own, at: F.xxhash64(F.slice(all_, at + 1, size))))


def _item_windows(both: DataFrame) -> DataFrame:
    """``item_id, kind, hash, item_place`` of the benchmark's windows; kind 0 is a template, others are so many exact words."""
    last, row = F.col("item_place") + WINDOW <= F.size("words"), ["item_id", "words", "exact"]
    plain = F.size(F.filter(F.slice("words", F.col("item_place") + 1, WINDOW), lambda w: ~w.isin(*PLACEHOLDERS)))
    whole = [both.select(*row, F.posexplode(window_hashes(F.col(c))).alias("item_place", "hash")).where(last).withColumn("plain", plain) for c in ("words", "exact")]
    found = whole[0].where(F.col("plain") >= LEAST_PLAIN).withColumn("kind", F.lit(0)).unionByName(whole[1].where(F.col("plain") < LEAST_PLAIN).withColumn("kind", F.lit(WINDOW)))
    for size in range(1, WINDOW):
        short = both.where(F.size("exact") == size).select(*row, F.lit(0).alias("item_place"), F.get(window_hashes(F.col("exact"), size), F.lit(0)).alias("hash"))
        found = found.unionByName(short.withColumns({"plain": F.lit(size), "kind": F.lit(size)}))
    return found.select("item_id", "kind", "hash", "item_place")


def _sent(df: DataFrame, rows: int) -> DataFrame:
    """The table, marked to be sent to every executor if it is small; otherwise both sides of its join are shuffled."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def text_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``key, item_id, share, words, consistent`` of every item found in a text; key is the text's MD5 digest."""
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "decontamination")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(posixpath.join(folder, name))
        return spark.read.parquet(posixpath.join(folder, name))

    items = benchmark.select(F.col("item_id"), F.col("text").alias("item_text")).dropDuplicates()
    cut = stored(_item_windows(items.select("item_id", words_of(template(F.col("item_text"))).alias("words"), words_of(bare(F.col("item_text"))).alias("exact"))), "item-windows")
    kinds = {r["kind"]: r["count"] for r in cut.groupBy("kind").count().collect()}
    cut = _sent(cut, sum(kinds.values()))

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null").withColumn("key", F.md5("text"))
    own = texts.select("key", words_of(template(F.col("text"))).alias("words"), words_of(bare(F.col("text"))).alias("exact"))
    # Only the kinds of windows that the items have are cut from the texts.
    cuts = [F.struct(F.lit(k).alias("kind"), window_hashes(F.col("exact" if k else "words"), k or WINDOW).alias("hashes")) for k in sorted(kinds.keys() | {0})]
    seen = own.select("key", F.inline(F.array(*cuts))).select("key", "kind", F.posexplode("hashes").alias("place", "hash"))
    size = F.when(F.col("kind") == 0, WINDOW).otherwise(F.col("kind"))
    parts = stored(
        seen.join(cut, ["hash", "kind"])
        .groupBy("key", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("item_place", F.col("item_place") + size - 1)))).alias("covered")),
        "parts",
    )
    # A word put in or left out moves the rest of a copy: parts at neighbouring shifts also count together.
    order = Window.partitionBy("key", "item_id").orderBy("shift")
    copies = parts.withColumn("apart", (F.col("shift") - F.lag("shift").over(order) > NEAR).cast("int")).withColumn("copy", F.coalesce(F.sum("apart").over(order), F.lit(0)))
    # Only texts with a match are read again, one of each, for the words behind placeholders.
    keys = stored(parts.select("key").distinct(), "keys")
    matched = texts.join(_sent(keys, keys.count()), "key", "left_semi").groupBy("key").agg(F.min("text").alias("text"))
    slots = F.filter("covered", lambda k: F.get("kinds", k).isin(*PLACEHOLDERS))
    pairs = F.transform(slots, lambda k: F.named_struct(F.lit("theirs"), F.get("theirs", k), F.lit("own"), F.get("own", k + F.col("shift").cast("int"))))
    known = items.select("item_id", words_of(bare(F.col("item_text"))).alias("theirs"), words_of(template(F.col("item_text"))).alias("kinds"))
    found = (
        copies.join(matched.select("key", words_of(bare(F.col("text"))).alias("own")), "key")
        .join(known, "item_id")
        .select(
            "key", "item_id", "covered", F.size("theirs").alias("item_size"),
            F.filter("covered", lambda k: ~F.get("kinds", k).isin(*PLACEHOLDERS)).alias("plain"),
            F.array_distinct(pairs).alias("pairs"),
            F.explode(F.array(F.struct(F.lit(True).alias("alone"), F.col("shift").cast("long").alias("at")), F.struct(F.lit(False).alias("alone"), F.col("copy").cast("long").alias("at")))).alias("part"),
        )
        .groupBy("key", "item_id", "part")
        .agg(*(F.array_distinct(F.flatten(F.collect_set(c))).alias(c) for c in ("covered", "plain", "pairs")), F.first("item_size").alias("item_size"))
        .withColumn("share", F.size("covered") / F.col("item_size"))
        .where((F.col("share") >= LEAST_SHARE) | (F.size("plain") >= LEAST_RUN))
        .withColumn("consistent", F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["theirs"]))))
        .groupBy("key", "item_id")
        .agg(F.max("share").alias("share"), F.max(F.size("covered")).alias("words"), F.max("consistent").alias("consistent"))
    )
    return stored(found, "found")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share, words, consistent`` of every benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  ``words`` of the item, ``share`` of them all, stand in its
    matching windows; a long passage counts whatever its share.  ``consistent``
    tells whether each replaced number, name or unit was replaced by the same
    one throughout.

    Items shorter than a window are found whole, word for word, and so are
    windows that are mostly placeholders.  An item of one common word is thus
    found wherever the word stands.  Null and empty texts match nothing.
    Repeated documents and documents without doc_id are all reported, repeated
    items once.
    """
    found = text_leaks(docs, benchmark)
    return docs.select("doc_id", F.md5(F.col("text").cast("string")).alias("key")).join(_sent(found, found.count()), "key").drop("key")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, in which no benchmark item is found.

    Items shorter than a window don't count: their few words also stand in
    texts that have nothing to do with them.
    """
    found = text_leaks(docs, benchmark).where(F.col("consistent") & (F.col("words") >= WINDOW)).select("key").distinct()
    return docs.join(_sent(found, found.count()), F.md5(docs["text"].cast("string")) == found["key"], "left_anti")
