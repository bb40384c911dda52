"""The daily load as a stream over the landing area's file listing.

New rows of the ``feed_files`` listing (one per delivered file) are read with Structured
Streaming.  Each micro-batch is handed to ``foreachBatch``, which sorts the batch dates it
contains and applies them with the daily job, oldest first.  Progress lives in the stream's
checkpoint; the warehouse's own file manifest makes a retried micro-batch harmless, because files
already recorded there are skipped.  With ``trigger(availableNow=True)`` the stream takes
everything available and stops, which is how a scheduler runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.batch.job import DailyJob
from tallyhouse.feeds import FEEDS
from tallyhouse.sources.landing import folder_date


def _apply_micro_batch(job: DailyJob, listing: DataFrame) -> None:
    """Apply the files of one micro-batch: dates ascending, seen files skipped."""
    files = listing.select("file_path", "batch_folder", "file_name")
    done = job.store.manifest()
    if done is not None:
        files = files.join(done.select("file_path"), "file_path", "left_anti")
    feeds = [f.file_name for f in FEEDS.values()]
    dated = (files.withColumn("batch_date", folder_date(F.col("batch_folder")))
                  .where(F.col("batch_date").isNotNull() & F.col("file_name").isin(*feeds))
                  .cache())
    try:
        for _ in job.apply_files(dated):
            pass
    finally:
        dated.unpersist()
    job.record_ignored()


def run(spark: SparkSession, landing_root: str, warehouse_path: str, checkpoint_path: str,
        listing_path: str | None = None, max_files_per_trigger: int | None = None) -> DailyJob:
    """Consume every available listing file from the checkpointed position, then stop.

    ``listing_path`` is where new listing files appear (default: the landing area's
    ``feed_files`` table).  Returns the job, whose warehouse holds the result.
    """
    job = DailyJob(spark, landing_root, warehouse_path)
    schema = job.area.feed_files().schema
    source = listing_path or f"{landing_root.rstrip('/')}/feed_files*.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (stream.writeStream
             .foreachBatch(lambda df, epoch_id: _apply_micro_batch(job, df))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return job
