"""The stages that turn raw documents into a training corpus.

Each stage takes (spark, docs, tables folder) and returns documents.  Its
result is written before the next stage reads it, so a stage that is run again
after a failure starts from files.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm import decontamination, pieces, queries, secrets, similar_texts, toxicity
from brigade.llm.columns import unused
from brigade.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, toxicity.fit(queries.labelled_documents(spark, folder, held_out=False)))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each group of similar texts, whatever its doc_id."""
    # Files are read in one order each time, so a row's number stays the same.
    row = unused(docs, "row_number")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    groups = similar_texts.similar_components(numbered.select(F.col(row).alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.without_leaks(docs, queries.table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a marker; the document stays."""
    clean = secrets.redact(docs, secrets.train(secrets.starter_findings(spark)))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and where each piece ends in its text."""
    return pieces.encode(docs, pieces.read_model(queries.tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar_texts", keep_one_of_similar),
    ("decontamination", drop_leaked),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder and read again."""
    root = work_folder(spark, "corpus-pipeline")
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(posixpath.join(root, name))
        docs = spark.read.parquet(posixpath.join(root, name))
    return docs
