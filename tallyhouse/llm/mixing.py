"""Mixing the sources of a corpus to target weights, with DataFrame functions alone.

Each source's words are packed end to end into blocks of a fixed length. The mix has as many slots
as the targets ask for. A slot of a source falls into an output shard at random, so a shard's counts
of the sources are multinomial draws given totals that meet the targets. Slot i of a source takes
block P(i) of it, where P is a pseudorandom permutation of the source's block numbers, another one
for each pass over the source; so no block comes twice before every block has come once. Slots and
blocks are then joined by block number, which spreads even a source that holds most of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import join_uneven, table
from tallyhouse.session import settle

WORD = "[^\\x20\\x09-\\x0D]+"
#: Primes above the number of blocks that a shard-sized step can reach; at least one of them has no
#: common factor with any block count below their product.
STEPS = (1000003, 1000033, 1000037)
_SLOTS_A_TASK = 1 << 16
_DOCUMENTS_A_BUCKET = 100_000


def water_fill(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """``sources`` (``source_key`` in order, ``source_size``) plus ``target``.

    Weights repeat over the sources in order. They share ``share`` times all sizes; a target stops
    at ``most`` times its source's size, and what is cut off is shared again by weight. Ordered by
    the level at which each source is full, the sources before the last level are full and the
    others take that level times their weight.
    """
    order = Window.orderBy(F.col("source_key").isNull(), "source_key")
    cycle = F.array(*map(F.lit, weights))
    weighed = (sources.withColumn("no", F.row_number().over(order))
                      .withColumn("weight", F.get(cycle, (F.col("no") - 1) % len(weights)).cast("double"))
                      .withColumn("limit", F.col("source_size") * F.lit(most)))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(everyone) * share
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    open_level = F.when(level * F.col("weight") <= F.col("limit"), level)
    return (weighed.withColumn("level", open_level)
                   .withColumn("level", F.max("level").over(everyone))
                   .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
                   .drop("level", "limit", "weight", "no"))


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0..size-1 applied to ``index``.

    Each of three rounds is a bijection: a step by a number without common factor with ``size``,
    then, below the largest power of two in ``size``, a multiplication by an odd number and a fold of
    the upper half of the bits onto the lower.
    """
    step = F.when(size % STEPS[0] != 0, STEPS[0]).when(size % STEPS[1] != 0, STEPS[1]).otherwise(STEPS[2])
    bits = F.length(F.bin(size)) - 1
    power = F.call_function("shiftleft", F.lit(1).cast("long"), bits)
    x = index
    for k in (1, 2, 3):
        x = (x * step + F.pmod(F.xxhash64(seed, F.lit(k)), size)) % size
        odd = F.pmod(F.xxhash64(seed, F.lit(-k)), F.lit(1 << 20)) * 2 + 1
        folded = (x * odd) % power
        folded = folded.bitwiseXOR(F.call_function("shiftright", folded, F.ceil((bits + 1) / 2).cast("int")))
        x = F.when(x < power, folded).otherwise(x)
    return x


def mix_sources(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, block_words: int = 64, shard_blocks: int = 65536, seed: int = 0,
                id: str = "doc_id", text: str = "text", source: str = "source",
                ) -> tuple[DataFrame, DataFrame]:
    """Which words of which documents make up the mix.

    Returns two tables. The first has one row per document: ``id``, ``row``, ``size`` (its words),
    ``source_size`` and ``target`` of its source, in words. The second is the mix itself: ``shard``,
    ``position`` in the shard, ``id``, ``row``, ``pass_no`` (which pass over the source), ``from_word`` and
    ``words``, one row per stretch of a document in a slot. No word comes more than ``most`` times.

    ``row`` numbers the rows of ``documents`` and joins the two tables, as ids may be null or repeated. A
    null source is a source of its own, the last one, and a null text has no words. Documents without words
    are in the first table only. The same input gives the same mix.
    """
    sized = settle(documents.select(
        F.col(id).alias("_id"), F.monotonically_increasing_id().alias("_row"), F.xxhash64(text).alias("_text"),
        F.col(source).alias("source_key"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("_source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = (sized.groupBy("_source").agg(F.first("source_key").alias("source_key"),
                                            F.count("*").alias("_rows"),
                                            F.sum("size").alias("source_size")))
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    slots = F.least(F.round(F.col("blocks") * F.col("target") / F.col("source_size")),
                    F.floor(F.col("blocks") * F.lit(most))).cast("long")
    plan = settle(water_fill(sources, weights, share, most)
                  .withColumn("blocks", blocks)
                  .withColumn("slots", F.when(F.col("source_size") > 0, slots).otherwise(0))
                  .drop("source_key"), "plan")
    known = join_uneven(sized.drop("source_key"), plan, "_source", "_rows")

    buckets = max(1, sized.count() // _DOCUMENTS_A_BUCKET)
    placed = (sized.where("size > 0")
                   .withColumn("_bucket", F.pmod(F.xxhash64("_id"), F.lit(buckets))))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = (placed.groupBy("_source", "_bucket").agg(F.sum("size").alias("_sum"))
                    .withColumn("_begin", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"))
    inside = (Window.partitionBy("_source", "_bucket").orderBy("_id", "_text", "_row")
                    .rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("_begin") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    low, high = F.col("block") * block_words, (F.col("block") + 1) * block_words
    stretches = (placed.join(begins, ["_source", "_bucket"]).withColumn("_first", first)
                 .withColumn("block", F.explode(F.expr(
                     f"sequence(_first div {block_words}, (_first + size - 1) div {block_words})")))
                 .select("_source", "block", "_id", "_row",
                         F.greatest(low - F.col("_first"), F.lit(0)).alias("from_word"),
                         (F.least(high, F.col("_first") + F.col("size"))
                          - F.greatest(low, F.col("_first"))).alias("words")))

    shards = F.lit(max(1, (plan.agg(F.sum("slots")).first()[0] or 0) // shard_blocks))
    tasks = (plan.where("slots > 0")
                 .withColumn("_task", F.explode(F.expr(f"sequence(0L, (slots - 1) div {_SLOTS_A_TASK})")))
                 .repartition("_source", "_task"))
    taken = (tasks.withColumn("slot", F.explode(F.expr(
                f"sequence(_task * {_SLOTS_A_TASK}, least(slots, (_task + 1) * {_SLOTS_A_TASK}) - 1)")))
             .withColumn("pass_no", F.expr("slot div blocks"))
             .select("_source", "pass_no",
                     permuted(F.expr("slot % blocks"), F.col("blocks"),
                              F.xxhash64("_source", "pass_no", F.lit(seed))).alias("block"),
                     F.pmod(F.xxhash64("_source", "slot", F.lit(seed)), shards).alias("shard"),
                     F.xxhash64("slot", "_source", F.lit(seed + 1)).alias("position")))
    # Slots come from a small table, so Spark would take them for one and broadcast them.
    mix = taken.hint("merge").join(stretches, ["_source", "block"])
    names = F.col("_id").alias(id), F.col("_row").alias("row")
    return (known.select(*names, "size", "source_size", "target"),
            mix.select("shard", "position", *names, "pass_no", "from_word", "words"))


def mixed_documents(documents: DataFrame, id: str = "doc_id", text: str = "text",
                    source: str = "source", **settings) -> DataFrame:
    """The documents as the mix takes them, with their columns.

    A document's text becomes the stretches that the mix takes, pass by pass, each pass on lines of
    its own. Documents of which nothing is taken are left out. Settings as for ``mix_sources``.
    """
    documents = settle(documents, "documents")  # their rows must have the same numbers each time
    _, mix = mix_sources(documents, id=id, text=text, source=source, **settings)
    runs = (mix.groupBy(F.col("row").alias("_row"))
               .agg(F.array_sort(F.collect_list(F.struct("pass_no", "from_word", "words"))).alias("_runs")))
    words = F.regexp_extract_all("_text", F.lit(f"({WORD}[\\x20\\x09-\\x0D]*)"), F.lit(1))
    joined = F.transform("_runs", lambda r: F.concat(
        F.array_join(F.slice("_words", (r["from_word"] + 1).cast("int"), r["words"].cast("int")), ""),
        F.when(r["from_word"] + r["words"] == F.size("_words"), "\n").otherwise("")))
    rows = documents.select(F.struct("*").alias("_document"), F.col(text).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    return (rows.join(runs, "_row").withColumn("_words", words)
                .withColumn("_mixed", F.rtrim(F.array_join(joined, ""), F.lit(" \t\n\x0b\x0c\r")))
                .select(*[F.col("_mixed" if c == text else f"_document.`{c}`").alias(c) for c in documents.columns]))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes from each: weights 5, 2, 1, 150% of the corpus."""
    known, mix = mix_sources(table(spark, folder, "documents"))
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return known.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0))).drop("row")
