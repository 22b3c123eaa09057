"""Keep the daily star current as snapshot files land, with Structured Streaming.

The stream only discovers which files arrived and which run dates they hold.
Each micro-batch reads the ``ds=`` folders of those files (where the source has none, the
arrived dates of the source) and runs the daily load for them in date order, so a date whose
files span several micro-batches is still loaded whole. Progress lives in the
query's checkpoint: a restart resumes after the last committed micro-batch,
and a replayed micro-batch reruns loads that are idempotent (dimensions only
gain members they lack, the fact is replaced by the same rows, and an older
date never replaces a newer fact).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.daily import DailyStar
from starmart.sources.feeds import read_feed


def snapshot_stream_load(
    spark: SparkSession,
    source: str,
    star: DailyStar,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> None:
    """Process every snapshot file available under ``source`` and stop.

    ``source`` is a folder (or glob) of Parquet snapshot files with ``ds`` and
    ``seq`` columns. Runs with ``availableNow`` so a scheduler can start it daily; run
    it continuously by calling it in a loop or switching the trigger.
    """
    schema = spark.read.parquet(source).schema

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        # One row per run date and arrived folder.
        arrived = batch.distinct().collect()
        if arrived:
            folders = sorted({r.folder for r in arrived if "/ds=" in r.folder})
            if folders:
                rows = spark.read.option("basePath", folders[0].rpartition("/ds=")[0]).parquet(*folders)
            else:
                rows = read_feed(spark, source)
            star.load_snapshots(rows.where(F.col("ds").isin(sorted({r.ds for r in arrived}))))

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .select("ds", F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"))
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
