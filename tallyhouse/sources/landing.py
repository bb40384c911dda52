"""The landing area: the listing of delivered files and the text rows of the four feeds.

Feed systems drop CSV files into ``incoming/<source>/<folder>/<file>``; a folder named
``yyyy-MM-dd`` is that day's batch.  The landing area is read as Parquet tables: ``feed_files``
(one row per delivered file, with its header line) and one table per feed holding every delivered
row as text plus ``batch_date``, ``source_file``, ``line_no`` and ``bad_line``.

This module decides which files a batch may load (header check), lands the rows of accepted
files, and lists the batch dates still waiting to be applied.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import BAD_LINE, FEED_FILES_TABLE, FEEDS, ORIGIN_COLUMNS, Feed
from tallyhouse.functions import text

VERDICT_COLUMNS = ("file_path", "batch_date", "file_name", "verdict", "reason",
                   "missing_columns", "extra_columns")
#: What tells the deliveries of one file apart: a hash of its records, and when it landed.
DELIVERY, LANDED_AT = "delivery", "landed_at"
BOM = "\ufeff"  # byte-order mark some systems write before the first header name


@dataclass(frozen=True)
class LandingArea:
    """Parquet tables of a landing area rooted at ``root`` (one ``<table>.parquet`` each).

    A file may be delivered again under its old path. Its rows are then those of the delivery that the
    listing names last, so one new row of the listing switches them all. Tables without the columns that
    tell deliveries apart hold one delivery of each file.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def deliveries(self) -> DataFrame:
        """The listing's latest row of every file."""
        listed = self.table(FEED_FILES_TABLE)
        if DELIVERY not in listed.columns:
            return listed
        latest = F.max_by(F.struct("*"), F.struct(LANDED_AT, DELIVERY))
        return listed.groupBy("file_path").agg(latest.alias("latest")).select("latest.*")

    def feed_files(self) -> DataFrame:
        return self.deliveries().drop(DELIVERY, LANDED_AT)

    def feed(self, feed: Feed | str) -> DataFrame:
        f = FEEDS[feed] if isinstance(feed, str) else feed
        rows = self.table(f.table)
        if DELIVERY not in rows.columns:
            return rows
        current = self.deliveries().select(F.col("file_path").alias("source_file"), DELIVERY)
        return rows.join(current, ["source_file", DELIVERY], "left_semi").select(*f.columns, *ORIGIN_COLUMNS, BAD_LINE)

    def feeds(self) -> dict[str, DataFrame]:
        return {name: self.feed(f) for name, f in FEEDS.items()}


def folder_date(folder: Column) -> Column:
    """The batch date a folder name denotes: a real day written ``yyyy-MM-dd``, else NULL."""
    return F.when(folder.rlike(text.ISO_DATE), folder.try_cast("date"))


def _spec_by_file_name() -> Column:
    """Map from feed file name to the sorted array of its column names."""
    pairs: list[Column] = []
    for f in FEEDS.values():
        pairs += [F.lit(f.file_name), F.array(*[F.lit(c) for c in sorted(f.columns)])]
    return F.create_map(*pairs)


def long_row_fields(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per file, the largest field count among its lines whose field count differs from the header.

    Only lines carrying ``bad_line`` are read, so the scan touches a tiny filtered slice.
    """
    parts = [
        df.where(F.col(BAD_LINE).isNotNull())
          .select("source_file", text.csv_field_count(F.col(BAD_LINE)).alias("fields"))
        for df in feeds.values()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("source_file").agg(F.max("fields").alias("max_bad_fields"))


def file_verdicts(feed_files: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Accept, junk or ignore every delivered file, naming missing and extra header columns.

    ignored: the folder is not a real ``yyyy-MM-dd`` date, or the file is none of the four feeds.
    junk: an empty file, a header whose set of names differs from the feed's (order free, a
    leading byte-order mark is not part of the first name), or a line with more fields than the
    header.  Everything else, header-only files included, is accepted.
    """
    spec = F.element_at(_spec_by_file_name(), F.col("file_name"))
    header = F.split(F.regexp_replace(F.col("header_line"), f"^{BOM}", ""), ",", -1)
    d = folder_date(F.col("batch_folder"))
    compared = d.isNotNull() & spec.isNotNull() & F.col("header_line").isNotNull()
    empty = F.array().cast("array<string>")
    missing = F.when(compared, F.array_sort(F.array_except(spec, header))).otherwise(empty)
    extra = F.when(compared, F.array_sort(F.array_except(header, spec))).otherwise(empty)

    long_rows = long_row_fields(feeds)
    files = (feed_files
             .select("file_path", "batch_folder", "file_name", "header_line")
             .join(long_rows, feed_files["file_path"] == long_rows["source_file"], "left")
             .select("file_path", "batch_folder", "file_name", "header_line", "max_bad_fields",
                     d.alias("batch_date"), missing.alias("missing_columns"),
                     extra.alias("extra_columns"), F.size(header).alias("header_fields")))

    reason = (F.when(F.col("batch_date").isNull(), "non_date_folder")
              .when(spec.isNull(), "unknown_file")
              .when(F.col("header_line").isNull(), "empty_file")
              .when((F.size("missing_columns") > 0) | (F.size("extra_columns") > 0), "header_mismatch")
              .when(F.coalesce(F.col("max_bad_fields") > F.col("header_fields"), F.lit(False)),
                    "long_row"))
    verdict = (F.when(F.col("reason").isin("non_date_folder", "unknown_file"), "ignored")
               .when(F.col("reason").isNotNull(), "junk")
               .otherwise("accepted"))
    return (files.withColumn("reason", reason)
                 .withColumn("verdict", verdict)
                 .select(*VERDICT_COLUMNS))


def land(feed: Feed, rows: DataFrame, accepted_files: DataFrame) -> DataFrame:
    """Rows of accepted files as raw text: empty strings become NULL, nothing else changes.

    ``accepted_files`` has one column, ``file_path``.  It is a file listing, far smaller than the
    rows, and the join lets Spark pick a broadcast when its measured size allows.
    """
    keep = accepted_files.select(F.col("file_path").alias("source_file"))
    return (rows.join(keep, "source_file", "left_semi")
                .select(*[text.null_if_empty(c) for c in feed.columns], *ORIGIN_COLUMNS))


def accepted_paths(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("verdict") == "accepted").select("file_path", "batch_date")


def delivered_files(feed_files: DataFrame, cutoff: dt.datetime | None = None,
                    done: DataFrame | None = None) -> DataFrame:
    """Feed files in date folders, with their ``batch_date``, that still wait to be applied.

    Files that arrived after ``cutoff`` are not visible yet.  ``done`` has the ``file_path`` of files
    already applied.  Junk files count too: they wait for their batch to run.
    """
    files = feed_files
    if cutoff is not None:
        files = files.where(F.col("arrived_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    files = (files.where(F.col("file_name").isin(*[f.file_name for f in FEEDS.values()]))
                  .withColumn("batch_date", folder_date(F.col("batch_folder")))
                  .where(F.col("batch_date").isNotNull()))
    return files if done is None else files.join(done.select("file_path"), "file_path", "left_anti")


def pending_batches(files: DataFrame) -> DataFrame:
    """Batch dates of waiting files (see ``delivered_files``), oldest first: the daily job's work queue."""
    return (files.groupBy("batch_date")
                 .agg(F.count("*").alias("files"), F.max("arrived_at").cast("timestamp_ntz").alias("latest_arrival"))
                 .orderBy("batch_date"))
