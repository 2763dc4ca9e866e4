"""Session settings and the shared work folder of the jobs."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime partition
# coalescing to about 128 MB per task, skew splitting, broadcast conversion)
# on.  Set spark.sql.shuffle.partitions to roughly the largest shuffle's
# size / 128 MB; adaptive execution merges partitions that come out small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, app_name: str = "brigade", conf: dict | None = None, shuffle_partitions: int | None = None
) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(int(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Bytes of a file that one task reads where it then sorts or groups the rows.
# Order lines take some ten bytes each in Parquet and several hundred in memory.
SMALL_SPLIT_BYTES = 16 << 20


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside read files in splits of at most SMALL_SPLIT_BYTES,
    so that the rows a task holds don't grow with the table.  The session's own
    setting is put back afterwards."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(SMALL_SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``
    or the context's checkpoint directory.

    Only a local-mode session without either setting gets a fresh local
    folder (and keeps it as its checkpoint directory); on a cluster the
    setting is required, since executors must reach the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a Spark Connect session: the setting is required
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if sc is not None and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="brigade-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "streaming jobs keep their state and outputs there"
    )


def work_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "brigade", job, run_id or uuid.uuid4().hex)
