"""Prepares the documents table for language-model training, stage by stage.

Each stage takes what the stage before kept, as written to Parquet, and hands on whole documents:
low-quality texts go, one document stays of each group of near duplicates, documents with benchmark
passages go, the sources are mixed to their target weights, and the mix is encoded to token files.
Each row is judged by itself: ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, mixing, quality, simhash, wavelet
from tallyhouse.llm.frames import table
from tallyhouse.session import settle


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows of a written table with ``_row``: their id, and a number that is the same on each reading."""
    return docs.withColumn("_row", F.struct("doc_id", F.monotonically_increasing_id().alias("no")))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.3 or higher."""
    model = quality.fit_on_tables(docs, table(spark, sf_dir, "labels"))
    whole = docs.select(F.struct("*").alias("document"), "text")
    return quality.quality(whole, model, id="document").where("score >= 0.3").select("document.*")


def keep_first_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, a null id being the smallest."""
    docs = _numbered(docs)
    groups = simhash.near_duplicates(docs, id="_row", shingle_words=3, radius=3)
    return docs.join(groups.where("_row = component_id").select("_row"), "_row", "left_semi").drop("_row")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    docs = _numbered(docs)
    found = decontamination.find_passages(docs, table(spark, sf_dir, "benchmark"), id="_row")
    return docs.join(found.where(F.size("items") > 0).select("_row"), "_row", "left_anti").drop("_row")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as a mix of the sources takes them: weights 5, 2 and 1, 150% of the words."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them."""
    return wavelet.document_tokens(spark, sf_dir, docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_of_copies),
    ("benchmark_passages", drop_benchmark_texts),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
