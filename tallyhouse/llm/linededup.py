"""Removal of lines that many documents share, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import join_uneven, table
from tallyhouse.session import settle

_BLANK = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines equal: outer white space and the case of A-Z don't count."""
    return F.translate(F.btrim(line, F.lit(_BLANK)), _UPPER, _LOWER)


def drop_common_lines(documents: DataFrame, id: str = "doc_id", text: str = "text",
                      min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Texts without the lines that ``min_documents`` or more documents hold.

    Returns one row per document: ``id``, ``n_lines`` before dropping, ``n_dropped`` and ``kept``,
    the other lines in their order, joined by line feeds. Keys shorter than ``min_chars`` code
    points never count. The document with the largest id keeps its lines. A null or empty text is
    one empty line. ``id`` names a document: rows that repeat an id count as one document, and each
    row comes back without its own common lines. Lines are compared by 128 bits of hash; only hashes are shuffled, and the text
    moves once, to meet the positions of the lines it loses.
    """
    docs = documents.select(F.col(id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    docs = docs.withColumn("_digest", F.xxhash64("_text"))
    keys = F.transform(F.split("_text", "\n", -1), line_key)
    line = F.transform(keys, lambda k, i: F.struct(
        i.alias("at"), F.when(F.length(k) >= min_chars, F.xxhash64(k)).alias("h"),
        F.xxhash64(k, F.lit(1)).alias("g")))
    lines = settle(docs.select("_id", "_digest", F.explode(F.filter(line, lambda x: x["h"].isNotNull())).alias("x"))
                       .select("_id", "_digest", "x.at", F.struct("x.h", "x.g").alias("line")), "lines")
    common = (lines.groupBy("line", "_id").agg(F.count("*").alias("n"))
                   .groupBy("line").agg(F.count("*").alias("documents"), F.sum("n").alias("n"),
                                        F.max("_id").alias("keeper"))
                   .where(F.col("documents") >= min_documents).select("line", "n", "keeper"))
    losses = (join_uneven(lines, settle(common, "lines"), "line", "n")
              .where(F.col("_id") != F.col("keeper"))
              .groupBy("_id", "_digest").agg(F.collect_set("at").alias("lost")))
    whole = docs.join(losses, ["_id", "_digest"], "left").withColumn("_lines", F.split("_text", "\n", -1))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("lost"))
    kept = F.when(F.col("lost").isNull(), F.col("_text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(F.col("_lines"), i)), "\n"))
    return whole.select(F.col("_id").alias(id), F.size("_lines").cast("long").alias("n_lines"),
                        F.when(F.col("lost").isNull(), 0).otherwise(F.size("lost")).cast("long").alias("n_dropped"),
                        kept.alias("kept"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of all documents and the digest of what is left without common lines."""
    kept = drop_common_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
