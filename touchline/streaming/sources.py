"""Streaming sources and an idempotent, restartable sink.

A stream keeps its progress (which files it has read) and its operator state
in its checkpoint location, so after a restart it continues where it
stopped.  Output goes to :class:`EpochSink`: each micro-batch overwrites its
own ``epoch=<id>`` folder, so a batch that is replayed after a failure
replaces its earlier, partial output instead of adding to it.  Readers see
the result through a batch view over all epochs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schema


def stream_table(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<path>/<table>.parquet`` (a file or a folder of files) as a stream."""
    reader = spark.readStream.schema(schema.struct_type(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    target = os.path.join(path, f"{table}.parquet")
    if os.path.isdir(target):
        return reader.parquet(target)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(path)


class EpochSink:
    """``foreachBatch`` target writing each micro-batch to ``<path>/epoch=<id>``."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All epochs written so far, with an ``epoch`` column."""
        return spark.read.option("basePath", self.path).parquet(self.path)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Start a query, process everything available now, and wait for it."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def latest_epoch_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest epoch (update-mode output)."""
    latest = rows.groupBy(*keys).agg(F.max("epoch").alias("epoch"))
    return rows.join(latest, [*keys, "epoch"])
