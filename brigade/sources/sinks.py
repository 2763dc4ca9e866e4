"""Writers for result tables and event files.

Writers refuse to replace an existing output unless the caller passes
``mode="overwrite"``; nothing at a caller's path is removed by default.
"""

from pyspark.sql import DataFrame

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Views at most this many rows are written as a single file.
SINGLE_FILE_MAX_ROWS = 100_000


def write_view(df: DataFrame, path: str, fmt: str = "csv", small: bool = False, mode: str = "errorifexists") -> None:
    """Write a result view to ``path``.

    ``small`` views (one row per station, hour or restaurant) are written as
    one file, keeping their row order; large ones stay partitioned.
    """
    out = df.coalesce(1) if small else df
    writer = out.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def write_json_lines(df: DataFrame, path: str, partition_by=None, options: dict | None = None, mode: str = "errorifexists") -> None:
    """Write one JSON object per line to ``path``."""
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_text_lines(df: DataFrame, column: str, path: str, partition_by=None, mode: str = "errorifexists") -> None:
    """Write the text of ``column`` to ``path``, one value per line."""
    cols = [column, *(partition_by or [])]
    writer = df.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
