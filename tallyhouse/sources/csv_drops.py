"""Landing delivered CSV files as the Parquet tables that the daily job starts from.

Files are read as physical lines, in as many splits as their size asks for, so that one huge file is
spread over the cluster.  A quoted value may hold line breaks: whether a line begins inside one
depends on the lines before it.  Each line is therefore read both ways, and the outcomes are chained
within a split and then from split to split, which also gives every record its number in the file.

A value in double quotes may hold commas, line breaks and doubled quotes.  A quote inside an
unquoted value is plain text, as is a backslash.  Empty lines between records are no records.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyhouse.feeds import BAD_LINE, FEED_BY_FILE, FEED_FILES_TABLE, FEEDS, Feed
from tallyhouse.session import scratch_folder, settle
from tallyhouse.sources.landing import BOM, DELIVERY, LANDED_AT, LandingArea, folder_date

_SPLIT = ("file", "split")


def _odd_quotes(value: Column) -> Column:
    return F.length(F.regexp_replace(value, '[^"]', "")) % 2 == 1


def _ends_inside(line: Column, inside: bool) -> Column:
    """Whether a quoted value is open after ``line``, given whether one was open before it."""
    return F.aggregate(F.split(line, ",", -1), F.lit(inside), lambda is_open, part: F.when(
        is_open | part.startswith('"'), is_open != _odd_quotes(part)).otherwise(False))


def record_values(record: Column) -> Column:
    """The values of one CSV record, quotes removed."""
    parts = F.split(record, ",", -1)
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit(False).alias("open"))

    def take(state: Column, part: Column) -> Column:
        last = F.size(state["done"]) - 1
        joined = F.concat(F.slice(state["done"], 1, F.greatest(last, F.lit(0))),
                          F.array(F.concat(F.get(state["done"], last), F.lit(","), part)))
        return F.struct(
            F.when(state["open"], joined).otherwise(F.concat(state["done"], F.array(part))).alias("done"),
            F.when(state["open"] | part.startswith('"'), state["open"] != _odd_quotes(part))
             .otherwise(False).alias("open"))

    quoted = F.aggregate(parts, start, take, lambda state: state["done"])
    plain = F.transform(quoted, lambda v: F.when(
        v.startswith('"'), F.replace(F.regexp_replace(v, r'^"|"\z', ""), F.lit('""'), F.lit('"'))).otherwise(v))
    return F.when(record.contains('"'), plain).otherwise(parts)


def _begins_inside(by: tuple[str, ...], order: str, first: Column) -> Column:
    """Whether a row begins inside a quoted value, if the first row of its group does so as ``first``.

    Rows have ``after_out`` and ``after_in``, how they end when begun outside and inside, and
    ``turns``, the rows up to here whose two outcomes swap.  The last row with a single outcome
    settles the matter; from there on only the swaps count.
    """
    before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    fixed = F.last(F.when(F.col("after_out") == F.col("after_in"), F.struct("after_out", "turns")), True).over(before)
    turns = F.coalesce(F.last("turns").over(before), F.lit(0))
    return F.when(fixed.isNull(), first != (turns % 2 == 1)).otherwise(
        fixed["after_out"] != ((turns - fixed["turns"]) % 2 == 1))


def _with_turns(rows: DataFrame, by: tuple[str, ...], order: str) -> DataFrame:
    swaps = (F.col("after_out") & ~F.col("after_in")).cast("int")
    upto = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("turns", F.sum(swaps).over(upto))


def _relative(path: str) -> Column:
    """``incoming/<source>/<folder>/<file>`` of a file's address."""
    plain = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(plain, r"([^/]+/[^/]+/[^/]+/[^/]+)\z", 1)


def records(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file``, ``line_no`` (the header is 1) and ``record`` of every record below ``folder``.

    A record's text is as delivered, without its line end.  A quoted value that is never closed
    runs to the end of its file.
    """
    path = scratch_folder(spark, "csv-lines")
    (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
          .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                  F.monotonically_increasing_id().alias("at"), "value")
          .write.parquet(path))
    lines = spark.read.parquet(path).withColumns({
        "after_out": _ends_inside(F.col("value"), False), "after_in": _ends_inside(F.col("value"), True)})
    lines = _with_turns(lines, _SPLIT, "at").withColumns({
        "if_out": _begins_inside(_SPLIT, "at", F.lit(False)), "if_in": _begins_inside(_SPLIT, "at", F.lit(True))})

    def begins(inside: str) -> Column:
        return ~F.col(inside) & ~F.col("value").isin("", "\r")

    def ends(inside: str) -> Column:
        return F.when(F.col(inside), F.col("after_in")).otherwise(F.col("after_out"))

    # One row per split of a file.
    splits = lines.groupBy(*_SPLIT).agg(
        F.max_by(ends("if_out"), "at").alias("after_out"), F.max_by(ends("if_in"), "at").alias("after_in"),
        F.count_if(begins("if_out")).alias("n_out"), F.count_if(begins("if_in")).alias("n_in"))
    splits = _with_turns(splits, ("file",), "split").withColumn(
        "inside", _begins_inside(("file",), "split", F.lit(False)))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    count = F.when(F.col("inside"), F.col("n_in")).otherwise(F.col("n_out"))
    splits = splits.select(*_SPLIT, "inside", F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias("earlier"))

    upto = Window.partitionBy(*_SPLIT).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (lines.join(splits, list(_SPLIT))
                .withColumn("within", F.when(F.col("inside"), F.col("if_in")).otherwise(F.col("if_out")))
                .withColumn("line_no", F.col("earlier") + F.sum(begins("within").cast("int")).over(upto))
                .where(F.col("within") | begins("within")))
    parts = F.array_sort(F.collect_list(F.struct("split", "at", "value")))
    whole = F.array_join(F.transform(parts, lambda p: p["value"]), "\n")
    return (numbered.groupBy("file", "line_no").agg(F.regexp_replace(whole, r"\r\z", "").alias("record"))
                    .select(_relative("file").alias("source_file"), F.col("line_no").cast("int"), "record"))


def _new_rows(rows: DataFrame, written: Callable[[], DataFrame], path: str) -> DataFrame:
    """Rows of deliveries that a ``written`` table, if there is one, doesn't hold yet."""
    try:
        known = written()
    except AnalysisException:
        return rows
    return rows.join(known.select(path, DELIVERY).distinct(), [path, DELIVERY], "left_anti")


def _feed_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Rows of one feed's files, values bound to the feed's columns by header name."""
    def value(name: str) -> Column:
        found = F.get("values", F.array_position("header", name).cast("int") - 1)
        return F.when(found != "", found).alias(name)

    day = folder_date(F.element_at(F.split("source_file", "/"), -2))
    return (rows.where(F.element_at(F.split("source_file", "/"), -1) == feed.file_name)
                .where(day.isNotNull() & (F.col("line_no") > 1))
                .select(*map(value, feed.columns), day.alias("batch_date"), "source_file", "line_no", DELIVERY,
                        F.when(F.size("values") != F.size("header"), F.col("record")).alias(BAD_LINE)))


def land_csv(spark: SparkSession, drops: str, landing_root: str) -> None:
    """Append the CSV files below ``drops`` to the landing tables at ``landing_root``.

    Files lie at ``incoming/<source>/<folder>/<file>``.  Every file is listed, with its header's
    names joined by commas; the rows of feed files in date folders go to their feed's table.  What a
    table already holds is left out, so landing a folder again, also after a failure, repeats nothing.
    A file whose records have changed is landed beside its earlier delivery.  The listing is written
    last: what it names has landed, and its latest row of a file says which delivery counts.  An empty
    file counts as arrived when it is landed.
    """
    root = landing_root.rstrip("/")
    scratch = scratch_folder(spark, "csv-records")
    records(spark, drops).write.parquet(scratch)
    found = spark.read.parquet(scratch)
    mark = F.regexp_replace("record", f"^{BOM}", "")
    content = found.groupBy("source_file").agg(F.bit_xor(F.xxhash64("line_no", "record")).alias(DELIVERY))
    headers = (found.where("line_no = 1").select("source_file", record_values(mark).alias("header"))
                    .join(content, "source_file"))
    rows = found.join(headers, "source_file").withColumn("values", record_values(F.col("record")))
    for feed in FEEDS.values():
        table = f"{root}/{feed.table}.parquet"
        _new_rows(_feed_rows(rows, feed), partial(spark.read.parquet, table), "source_file").write.mode("append").parquet(table)

    delivered = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(drops)
    filled = delivered.select(_relative("_metadata.file_path").alias("file_path"), "length", "modificationTime")
    # Spark reads no rows from empty files, but its list of the folder has them.
    files = (spark.createDataFrame([(path,) for path in delivered.inputFiles()], "path string")
                  .select(_relative("path").alias("file_path")).join(filled, "file_path", "left"))
    counts = found.groupBy(F.col("source_file").alias("file_path")).agg(F.count("*").alias("n"))
    place = F.split("file_path", "/")
    listing = (files.join(counts, "file_path", "left")
                    .join(headers.withColumnRenamed("source_file", "file_path"), "file_path", "left")
                    .select("file_path", F.element_at(place, -3).alias("feed_source"),
                            F.element_at(place, -2).alias("batch_folder"), F.element_at(place, -1).alias("file_name"),
                            F.array_join("header", ",").alias("header_line"),
                            F.coalesce("n", F.lit(0)).cast("int").alias("line_count"),
                            F.coalesce("length", F.lit(0)).cast("bigint").alias("byte_size"),
                            F.coalesce("modificationTime", F.current_timestamp()).cast("timestamp_ntz")
                             .alias("arrived_at"),
                            F.coalesce(DELIVERY, F.lit(0)).alias(DELIVERY),
                            F.current_timestamp().cast("timestamp_ntz").alias(LANDED_AT)))
    new = settle(_new_rows(listing, LandingArea(spark, root).deliveries, "file_path"), "listing")
    new.write.mode("append").parquet(f"{root}/{FEED_FILES_TABLE}.parquet")


def landed_lines(spark: SparkSession, landing_root: str) -> DataFrame:
    """All landed rows of the four feeds in one form, values in the order of their feed's columns."""
    out = None
    for feed in FEED_BY_FILE.values():
        rows = LandingArea(spark, landing_root).feed(feed).select(
            "source_file", "line_no", "batch_date", F.lit(feed.name).alias("feed"),
            F.array(*feed.columns).alias("fields"), BAD_LINE)
        out = rows if out is None else out.unionByName(rows)
    return out
