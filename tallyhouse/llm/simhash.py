"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Equal fingerprints are merged first, so copies cost nothing further. Fingerprints within the radius
r are then found in 2^(r+1) - 1 tables: each bit position gets a nonzero vector of r+1 bits, table v
keeps the positions whose vector has an odd product with v, and any r positions leave some table
without any of them. So every pair within the radius agrees on all kept bits of some table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import join_uneven, table
from tallyhouse.operators.components import connected_components
from tallyhouse.session import settle

BITS = 64
#: Fingerprints compared with each other in one piece of a large bucket.
BUCKET_PIECE = 2048
_HASHED_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The text's fingerprint: each bit is the majority of that bit over its shingles' XXH64.

    A-Z count as lower case, words are runs without ASCII white space, and a text of fewer words
    than a shingle is one shingle. A text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    digest, total = xxhash.xxh64_digest, len(words) - k + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, _HASHED_AT_ONCE):
        part = words[at : min(total, at + _HASHED_AT_ONCE) + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k))))
        raw = np.frombuffer(b"".join([digest(s, seed) for s in shingles]), np.uint8)
        ones += np.unpackbits(raw.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(documents: DataFrame, id: str = "doc_id", text: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id`` and ``simhash`` (the fingerprint as a signed long) of every row."""
    schema = documents.select(id).withColumn("simhash", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=[id, "simhash"])

    return documents.select(id, text).mapInArrow(run, schema)


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Bit masks such that any two values within ``radius`` bits agree under at least one."""
    vectors = 1 << (radius + 1)
    return [sum(1 << i for i in range(bits) if ((i % (vectors - 1) + 1) & v).bit_count() % 2)
            for v in range(1, vectors)]


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all values within ``radius`` of each other, directly or through others.

    Values are 64 bits, signed or not; links hold them signed. They are compared unsigned, since numpy
    counts the bits of a negative number's absolute value.
    """
    rest, links = np.unique(values.view(np.uint64)), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            near = np.bitwise_count(rest ^ front.pop()) <= radius
            found = rest[near]
            links += [(int(root.view(np.int64)), x) for x in found.view(np.int64).tolist()]
            front.extend(found)
            rest = rest[~near]
    return links


def fingerprint_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """``a`` and ``b``: links between different fingerprints (column ``simhash``, each once) that
    connect exactly the fingerprints that pairs within ``radius`` bits connect.

    Buckets of two are compared at once. Larger ones are dealt out in pieces of a few thousand
    fingerprints, each pair of pieces compared in a task of its own, and only links that span what
    they connect are returned.
    """
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in covering_masks(radius)])
    keyed = (distinct.select("simhash", F.posexplode(masks).alias("slot", "mask"))
                     .select("simhash", "slot", F.col("simhash").bitwiseAND(F.col("mask")).alias("bucket")))
    buckets = settle(keyed.groupBy("slot", "bucket")
                          .agg(F.count("*").alias("n"), F.min("simhash").alias("a"),
                               F.max("simhash").alias("b"))
                          .where("n > 1"), "buckets")
    pairs = buckets.where("n = 2").select("a", "b").where(F.bit_count(F.expr("a ^ b")) <= radius)
    parts = F.ceil(F.col("n") / BUCKET_PIECE).cast("int")
    dealt = (keyed.join(buckets.where("n > 2").select("slot", "bucket", parts.alias("parts")),
                        ["slot", "bucket"])
                  .withColumn("part", F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .groupBy("slot", "bucket", F.least("part", "other").alias("i"),
                           F.greatest("part", "other").alias("j"))
                  .agg(F.collect_list("simhash").alias("values")))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(groups: pd.Series) -> pd.Series:
        return groups.map(lambda x: [{"a": a, "b": b} for a, b in spanning_links(x, radius)])

    found = dealt.select(F.explode(linked("values")).alias("x")).select("x.a", "x.b")
    return pairs.unionByName(found).distinct()


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Every document's fingerprint and group of near duplicates.

    Returns one row per input row: ``id``, ``fingerprint`` (hexadecimal) and ``component_id``, the
    smallest id reachable over fingerprints that differ in at most ``radius`` bits. Null and empty
    texts have fingerprint 0 and link like any other; a null id never names a group unless the
    group has no other. Other columns are ignored. An empty table gives an empty result.
    """
    docs = settle(fingerprints(documents, id, text, shingle_words)
                  .select(F.col(id).alias("_id"), "simhash"), "simhash")
    distinct = settle(docs.groupBy("simhash").agg(F.min("_id").alias("first"), F.count("*").alias("n")),
                      "simhash")
    roots = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots.select(F.col("node").alias("simhash"), "root"), "simhash", "left")
    rooted = settle(rooted.withColumn("root", F.coalesce("root", "simhash")), "simhash")
    groups = settle(rooted.groupBy("root").agg(F.min("first").alias("component_id"),
                                               F.count("*").alias("members")), "simhash")
    named = settle(join_uneven(rooted, groups, "root", "members")
                   .select("simhash", "component_id", "n"), "simhash")
    return join_uneven(docs, named, "simhash", "n").select(
        F.col("_id").alias(id), F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, radius=3)
