"""Structured Streaming jobs.

Each job runs on a stream source (by default new Parquet files of a table),
keeps its state under the shared checkpoint folder and can be stopped and
resumed: outputs of a micro-batch are written under that batch's epoch, so
a replayed batch overwrites its own output instead of adding to it.
"""
