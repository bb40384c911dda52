"""The warehouse as a function of everything landed: every batch date applied to an empty store.

Reporting queries, reconciliation checks and the staging views all read this build.  It is one
Spark plan over the whole landing area, equal to what the daily job produces by applying the
dates one at a time, and it writes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS
from tallyhouse.plans.warehouse import BatchRun, Settings, Staged, apply_batches, stage_master, stage_sales
from tallyhouse.session import scratch_folder
from tallyhouse.sources import landing


# Intermediates written out and read back: the classified rows every later step branches
# from, and the tables queries read.  Everything else is derived from these by short plans and
# is cached instead.
ANCHOR_PREFIXES = ("classified_", "marked_")
ANCHOR_TABLES = frozenset({"stage_sales", "dim_store", "dim_product", "dim_customer", "fact_sales"})


class WrittenStages:
    """Materialises the anchor intermediates of a build as Parquet in one scratch folder and
    reads them back, so that every later step, and every query over the result, plans a short
    query; the small frames between anchors are cached."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.cached: list[DataFrame] = []

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        if not (name.startswith(ANCHOR_PREFIXES) or name in ANCHOR_TABLES):
            out = df.persist()
            self.cached.append(out)
            return out
        path = f"{self.folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@dataclass
class Build:
    area: landing.LandingArea
    verdicts: DataFrame
    landed: dict[str, DataFrame]
    dates: list[dt.date]
    run: BatchRun


_BUILDS: dict[tuple, Build] = {}
_LANDINGS: dict[tuple, tuple] = {}
_STAGED: dict[tuple, tuple[Staged, list[DataFrame]]] = {}


def landed_rows(area: landing.LandingArea, verdicts: DataFrame,
                dates: list[dt.date] | None = None) -> dict[str, DataFrame]:
    """Per feed, the landed text rows of accepted files (of ``dates`` when given)."""
    accepted = landing.accepted_paths(verdicts)
    if dates is not None:
        accepted = accepted.where(F.col("batch_date").isin(*dates))
    out = {}
    for name, feed in FEEDS.items():
        rows = area.feed(feed)
        if dates is not None:
            rows = rows.where(F.col("batch_date").isin(*dates))
        out[name] = landing.land(feed, rows, accepted)
    return out


def accepted_dates(verdicts: DataFrame) -> list[dt.date]:
    """Dates with at least one accepted file; a bounded list (one entry per day)."""
    rows = (verdicts.where(F.col("verdict") == "accepted")
                    .select("batch_date").distinct().orderBy("batch_date").collect())
    return [r[0] for r in rows]


def landing_of(spark: SparkSession, root: str) -> tuple[landing.LandingArea, DataFrame, dict[str, DataFrame]]:
    """The landing area at ``root``, its files' verdicts and its accepted rows per feed."""
    key = (id(spark), root)
    if key not in _LANDINGS:
        area = landing.LandingArea(spark, root)
        verdicts = landing.file_verdicts(area.feed_files(), area.feeds()).cache()
        _LANDINGS[key] = area, verdicts, landed_rows(area, verdicts)
    return _LANDINGS[key]


def staged(spark: SparkSession, root: str, feed: str) -> Staged:
    """One feed of the landing area at ``root`` after the staging rules, without the rest of the warehouse."""
    key = (id(spark), root, feed)
    if key not in _STAGED:
        landed = landing_of(spark, root)[2][feed]
        m = WrittenStages(spark, scratch_folder(spark, f"staged-{feed}"))
        done = stage_sales(landed, None, m) if feed == "sales" else stage_master(FEEDS[feed], landed, None, m)
        _STAGED[key] = done, m.cached
    return _STAGED[key][0]


def build(spark: SparkSession, root: str, settings: Settings = Settings()) -> Build:
    """The full build over the landing area at ``root``; reused within a session.

    Intermediate tables are written under the session's checkpoint location.
    """
    key = (id(spark), root, settings)
    if key in _BUILDS:
        return _BUILDS[key]
    area, verdicts, landed = landing_of(spark, root)
    dates = accepted_dates(verdicts)
    stages = WrittenStages(spark, scratch_folder(spark, "build"))
    ready = {feed: _STAGED[id(spark), root, feed][0] for feed in FEEDS if (id(spark), root, feed) in _STAGED}
    run = apply_batches(spark, landed, None, dates, settings, materialize=stages, staged=ready)
    run.cached.extend(stages.cached)
    for feed, done in run.staged.items():
        _STAGED.setdefault((id(spark), root, feed), (done, []))
    b = Build(area=area, verdicts=verdicts, landed=landed, dates=dates, run=run)
    _BUILDS[key] = b
    return b


def forget() -> None:
    """Drop every cached build (and its persisted intermediates)."""
    for b in _BUILDS.values():
        b.run.release()
    for _, verdicts, _ in _LANDINGS.values():
        verdicts.unpersist()
    for _, cached in _STAGED.values():
        for df in cached:
            df.unpersist()
    _STAGED.clear()
    _BUILDS.clear()
    _LANDINGS.clear()
