"""Credentials in texts: candidates by pattern, false alarms removed by a random forest.

The forest is trained on labelled findings and judges a candidate by its
length, how often the kind of character changes, how much of it common
syllables cover, whether it is part of a path, and the words around it.  Long
mixed strings are candidates anywhere, and so is any value, however short, that
is assigned to the name of a credential.  The forest is
applied as a column expression, so texts are read once and never leave the
executors.
"""

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.columns import let

# Sixteen or more characters of keys and tokens, with a digit among them.
LONG = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_=-]*\d)[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])"
# The name of a credential and the sign that assigns a value to it; not what is only about one, such as a token count.
NAMED = (
    r"(?i:passw(?:or)?d|passphrase|pwd|secret(?!ar)|token(?!s|i[sz])|credential|(?:api|access|private|auth|signing|encryption|account)[ _.-]?key|authorization|auth(?![a-z]))"
    r"(?i:[\w.-]{0,20}(?<!count|length|size|type|name|file|path|url|uri|limit|hint|policy|expiry|expires))"
    r"(?:\\?[\"'])?\]?[ \t]{0,3}(?:=>|:=|=|:)[ \t]{0,3}(?i:(?:bearer|basic)[ \t]{1,3})?"
)
# Whatever is assigned to such a name: up to the closing quotation mark, or else up to white space, the
# next assignment or closing punctuation.
QUOTED = rf"(?<={NAMED}(\\?[\"']))(?:(?!\1)(?:\\.|[^\\\n]))++(?=\1)"
BARE = rf"(?<={NAMED}(?:\\?[\"'])?)(?![\"'<=>]|\\[\"']|(?i:bearer|basic)\s)(?:[^\s\"'<&,;.)}}\]\\]|<(?!/?\w+[\s/>])|[&,;](?![\w.-]+[\"']?[=:])(?![\s\"'&,;.)}}\]]|$)|[\"'.)}}\]\\](?![\s\"'&,;.)}}\]]|$))++"
CANDIDATE = rf"(?<=[=:>\s\"'])(?<=[=:>][\s\"'\\]{{0,5}}|(?i:bearer|basic)\s{{1,3}})(?:{QUOTED}|{BARE})|{LONG}"
BEFORE, AFTER = 40, 20  # characters around a candidate that are looked at
TELLING = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer)"
HARMLESS = r"(?i)(sha-?\d|md5|digest|checksum|commit|revision|uuid|build|hash|order|invoice|phone|card|account|isbn)"
ASSIGNED = r"""(?i)[a-z_]\w*["']?\s*(=|:|=>)\s*["']?$"""
# Frequent syllables of words and identifiers.
COMMON = r"(?i)(tion|ing|the|and|ent|ion|for|ter|ate|ver|con|com|pro|per|est|all|data|file|user|name|image|index|test|node|page|list|time|type|main|http|www|view|item)"
# Values that stand for a credential or fetch it: nothing, types, variables, calls and masks.
STAND_IN = (
    r"(?i)^(null|none|nil|undefined|true|false|yes|no|str|string|text|bytes|int|integer|optional|required|missing|invalid|expired|wrong|empty|unknown|todo|example|changeme|redacted)\b\W*$"
    r"|^[$%{<\[(]|^[*x.•_-]+$|\w\(|^(os|process|self|this|config|settings|env|args|request|req|params)\.|^your\b"
)
FEATURES = ("length", "changes", "digits", "words", "path", "telling", "harmless", "assigned", "named", "stand_in", "in_prose")
REPLACEMENT = "[SECRET]"


def features(value: Column, before: Column, after: Column) -> Column:
    """What the forest sees of a candidate, as a struct of doubles."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0")
    size = F.length(value)
    yes = lambda condition: condition.cast("double")
    columns = {
        "length": F.least(size, F.lit(100)).cast("double"),
        "changes": F.length(kinds) / size,
        "digits": F.length(F.regexp_replace(value, "[^0-9]+", "")) / size,
        "words": (size - F.length(F.regexp_replace(value, COMMON, ""))) / size,
        "path": yes(before.rlike(r"[/.~\\]$") | after.rlike(r"^[/.@]\w") | value.rlike("/[^/]*/")),
        "telling": yes(before.rlike(TELLING)),
        "harmless": yes(before.rlike(HARMLESS)),
        "assigned": yes(before.rlike(ASSIGNED)),
        "named": yes(before.rlike(rf"{NAMED}(?:\\\\?[\"'])?$")),
        "stand_in": yes(value.rlike(STAND_IN)),
        # A plain word after a colon and a space, with more of the sentence behind it.
        "in_prose": yes(before.rlike(r":\s+$") & value.rlike(r"^\p{L}[\p{Ll}'-]*$") & after.rlike(r"^[,;]? +[\p{L}\p{N}]|^[.!?]")),
    }
    return F.struct(*(columns[name].cast("double").alias(name) for name in FEATURES))


def starter_findings(spark: SparkSession, each: int = 60) -> DataFrame:
    """``before, value, after, secret``: labelled findings to begin with.

    All of them are made up by rule from running numbers; none was ever a real
    credential.  Add reviewed findings of your own corpus to them.
    """
    hexed = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(hexed)), "[+/=]", "x")
    digits = F.translate(hexed, "abcdef", "012345")
    uuid = F.concat_ws("-", hexed.substr(1, 8), hexed.substr(9, 4), hexed.substr(13, 4), hexed.substr(17, 4), hexed.substr(21, 12))
    kinds = [
        ('token = "', hexed.substr(1, 40), '" ', 1),
        ("the api_key: ", mixed.substr(1, 32), "\n", 1),
        ("set password=", mixed.substr(1, 20), " and", 1),
        ("export ACCESS_KEY=", F.upper(mixed.substr(1, 20)), "\n", 1),
        ("Authorization: Bearer ", mixed.substr(1, 40), "", 1),
        ('"client_secret": "', hexed.substr(1, 32), '",', 1),
        ("secret ", mixed.substr(1, 36), " ", 1),
        ("fixed in commit ", hexed.substr(1, 40), ". ", 0),
        ("checksum sha256: ", hexed, "\n", 0),
        ("request uuid ", uuid, " was", 0),
        ("see https://host.test/images/", F.concat(F.lit("item-view-"), digits.substr(1, 12)), ".png", 0),
        ("call or pay with ", digits.substr(1, 16), " before", 0),
        ("order number ", digits.substr(1, 20), ",", 0),
        ("in module ", F.concat(F.lit("user_data_version_"), digits.substr(1, 4)), " of", 0),
        ("/var/lib/", F.concat(F.lit("test/node_list/file"), digits.substr(1, 6)), "/main", 0),
        ("write to ", F.concat(F.lit("information-"), digits.substr(1, 6)), "@host.test", 0),
    ]
    short = F.concat(F.lit("p"), mixed.substr(1, 7))
    word = F.translate(hexed.substr(1, 9), "0123456789", "ghijklmnop")
    one_of = lambda *values: F.element_at(F.array(*map(F.lit, values)), (F.col("id") % len(values) + 1).cast("int"))
    kinds += [
        ("password=", short, "\n", 1),
        ("DB_PASSWORD=", word, "\n", 1),
        ("password: ", short, " and", 1),
        ("password: ", word, "\n", 1),
        ('"password": "', word, '",', 1),
        ("/login?token=", short, "&page=2", 1),
        ("pwd = '", F.concat(word, F.lit("!")), "'", 1),
        ("api_key=", F.upper(word), " ", 1),
        ("password: ", one_of("required", "string", "none", "null", "********", "${PASSWORD}"), "\n", 0),
        ("password=", one_of("None", "os.environ[", "$PASSWORD", "get_password(", "self.password", "true"), "\n", 0),
        ('"token": "', one_of("string", "{token}", "${TOKEN}", "<token>", "xxxx", "your token"), '",', 0),
        ("the secret: ", one_of("work", "never", "it", "patience", "a", "keep"), " and more of it", 0),
        ("their secret: ", one_of("love", "time", "practice", "butter", "salt", "trust"), ". Then", 0),
        ("/files?page=", hexed.substr(1, 32), "&x=1", 0),
        ("commit=", hexed.substr(1, 40), "\n", 0),
    ]
    ids = spark.range(0, each, 1, 1)
    rows = [ids.select(F.lit(b).alias("before"), v.alias("value"), F.lit(a).alias("after"), F.lit(float(s)).alias("secret")) for b, v, a, s in kinds]
    return reduce(DataFrame.unionByName, rows)


def train(findings: DataFrame, trees: int = 15, depth: int = 5) -> RandomForestClassificationModel:
    """The forest over labelled findings ``before, value, after, secret`` (0 or 1)."""
    rows = findings.where("value is not null and secret in (0, 1)").select(
        features(F.col("value"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))).alias("f"), F.col("secret").cast("double").alias("secret")
    )
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.select("f.*", "secret"))
    return RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="sqrt").fit(rows)


def probability(forest: RandomForestClassificationModel, seen: Column) -> Column:
    """The forest's mean share of secrets for a struct of features, as an expression."""

    def grow(node) -> Column:
        if node.subtreeDepth() == 0:
            counts = list(node.impurityStats().stats())
            return F.lit(float(counts[1] / sum(counts)) if len(counts) > 1 else 0.0)
        split = node.split()
        return F.when(seen[FEATURES[split.featureIndex()]] <= split.threshold(), grow(node.leftChild())).otherwise(grow(node.rightChild()))

    trees = [grow(tree._call_java("rootNode")) for tree in forest.trees]
    return reduce(Column.__add__, trees) / len(trees)


def judged(text: Column, forest: RandomForestClassificationModel) -> Column:
    """Every candidate of a text in order, as ``before, value, after, score``; empty without any.

    ``before`` and ``after`` are the whole stretches of text up to the next candidates.
    """

    def look(found: Column) -> Column:
        # What the forest sees around a candidate reaches over the candidates next to it.
        earlier = lambda k: F.when(k > 0, F.concat(F.right(F.get(found["pieces"], k - 1), F.lit(BEFORE)), F.get(found["values"], k - 1))).otherwise("")
        around = F.transform(
            found["values"],
            lambda v, k: F.struct(
                F.get(found["pieces"], k).alias("before"),
                v.alias("value"),
                F.get(found["pieces"], k + 1).alias("after"),
                F.concat(earlier(k), F.right(F.get(found["pieces"], k), F.lit(BEFORE))).alias("seen_before"),
                F.concat(F.left(F.get(found["pieces"], k + 1), F.lit(AFTER)), F.coalesce(F.get(found["values"], k + 1), F.lit(""))).alias("seen_after"),
            ),
        )
        return F.transform(
            around,
            lambda c: let(
                features(c["value"], F.right(c["seen_before"], F.lit(BEFORE)), F.left(c["seen_after"], F.lit(AFTER))),
                lambda seen: F.struct(c["before"].alias("before"), c["value"].alias("value"), c["after"].alias("after"), probability(forest, seen).alias("score")),
            ),
        )

    found = F.struct(F.split(text, CANDIDATE, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"))
    return let(found, look)


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """One row for each candidate: ``doc_id, place, value_sha256, length, score, secret``.

    ``place`` counts the text's candidates from 0.  Values are returned as
    digests, so that the report holds no credentials.  Null and empty texts
    have no candidates; repeated rows are reported each.
    """
    with_any = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", judged(F.col("text"), forest).alias("found"))
    return with_any.select("doc_id", F.posexplode("found").alias("place", "c")).select(
        "doc_id", "place", F.sha2(F.col("c.value"), 256).alias("value_sha256"), F.length("c.value").alias("length"), F.col("c.score").alias("score"), (F.col("c.score") >= threshold).alias("secret")
    )


def redact(docs: DataFrame, forest: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a marker; other texts and columns stay as they are."""
    clean = let(
        judged(F.col("text"), forest),
        lambda found: F.concat(
            F.get(found, F.lit(0))["before"],
            F.array_join(F.transform(found, lambda c: F.concat(F.when(c["score"] >= threshold, F.lit(REPLACEMENT)).otherwise(c["value"]), c["after"])), ""),
        ),
    )
    return docs.withColumn("text", F.when(F.col("text").rlike(CANDIDATE), clean).otherwise(F.col("text")))
