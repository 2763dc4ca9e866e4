"""Reading the project's tables with declared schemas."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from brigade.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``base``."""
    return posixpath.join(base.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table under ``base`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The streaming file source lists a folder or a glob; wrapping the last
    character in a character class turns a single file into a one-file glob.
    """
    path = path.rstrip("/")
    return re.sub(r"(.)$", r"[\1]", path)


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of new files, oldest first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(exact_glob(table_path(base, name)))


# Upper bound on the tasks a small input is spread over.
SPREAD_MAX_PARTITIONS = 256


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a batch input over at least ``partitions`` tasks (default: the
    cluster's default parallelism, at most SPREAD_MAX_PARTITIONS) before
    CPU-heavy per-row work.

    A large input already arrives in many splits and is returned unchanged;
    a small file with one or two row groups would otherwise be parsed by
    one task.  The round-robin shuffle is sorted first, so a retried task
    gets the same rows.
    """
    if df.isStreaming:
        return df
    try:
        target = partitions or min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_MAX_PARTITIONS)
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the cluster context (Spark Connect)
        # cannot count input splits; spreading is only an optimisation.
        return df
    if current >= target:
        return df
    return df.repartition(target)
