"""The operators applied to whole tables, each as ``job(spark, tables_folder)``."""

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm import decontamination, fingerprints, licences, merkle, pieces, quality, reports, secrets, similar_texts, token_archive, toxicity, url_filter, whitening
from brigade.session import work_folder

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality: the labellers' joint label and the linear scorer's judgement."""
    return quality.quality(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's winnowing fingerprint, and how it reacts to an edited text and to the next one."""
    return fingerprints.compared_with_next(table(spark, folder, "documents"))


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    return pieces.round_trips(table(spark, folder, "documents"), pieces.read_model(tokenizer_file("piece_bpe_32k.model")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written to Huffman-coded files and read back."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    out = posixpath.join(work_folder(spark, "token-files"), "archive")
    token_archive.write_archive(table(spark, folder, "documents"), tokenizer, END_ID, out)
    return token_archive.archive_checks(spark, out)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential candidate in the documents, with the forest's judgement."""
    return secrets.find_secrets(table(spark, folder, "documents"), secrets.train(secrets.starter_findings(spark)))


def held_out_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well the learned quality score orders labelled documents that its model has not seen."""
    labels = table(spark, folder, "labels").where("quality in (0, 1)").select("doc_id", F.col("quality").alias("good"))
    return reports.held_out_order(table(spark, folder, "documents").select("doc_id", "text"), labels)


def toxicity_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Share of documents that the toxicity model rejects, per source."""
    model = toxicity.fit(labelled_documents(spark, folder, held_out=False))
    return reports.rejected_by_source(table(spark, folder, "documents"), model)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the learned model."""
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES, url_filter.train(url_filter.starter_urls(spark)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, also with other numbers, names or units."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component under links between texts that share most of their word runs."""
    return similar_texts.similar_components(table(spark, folder, "documents"))


def labelled_documents(spark: SparkSession, folder: str, held_out: bool = True) -> DataFrame:
    """``doc_id, text, toxic`` to learn from, without the fifth of ids that is held out."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    labels = labels.where(~is_held_out()) if held_out else labels
    return labels.join(table(spark, folder, "documents").select("doc_id", "text"), "doc_id")


def is_held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from labelled documents that are not held out."""
    model = toxicity.fit(labelled_documents(spark, folder))
    scores = toxicity.toxicity(table(spark, folder, "documents"), model)
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened coordinates on the 32 leading principal components."""
    return whitening.whiten(table(spark, folder, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding")).alias("x")))


def tampered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents, and whether proofs reveal that line breaks were removed from about half of them."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = merkle.row_digest(*columns[:-1], F.replace("text", F.lit("\n"), F.lit("")))
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    rows = table(spark, folder, "documents").select(
        F.col("source").alias("group"), F.col("doc_id").alias("at"), merkle.row_digest(*columns).alias("leaf"), F.struct("doc_id", F.when(chosen, altered).alias("altered")).alias("row")
    )
    proofs = merkle.manifest(rows).select(
        "row.*", "leaf", "root", "siblings", F.filter("siblings", lambda s: ~s["top"]).alias("inner"), F.filter("siblings", lambda s: s["top"]).alias("above")
    )
    digests = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    folded = proofs.withColumn("subroot", merkle.fold(F.col("leaf"), F.col("inner"))).withColumn(
        "folded_root", merkle.fold(F.when(F.col("altered").isNull(), F.col("subroot")).otherwise(merkle.fold(F.col("altered"), F.col("inner"))), F.col("above"))
    )
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(digests, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases and notices."""
    return licences.find_licences(table(spark, folder, "documents"))
