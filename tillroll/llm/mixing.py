"""Mixing documents of several sources to target weights."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.steps import stored

WORD_GAP = "[\\x20\\x09-\\x0D]+"
WORD_END = "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])"
STRETCHES = 4096  # pieces of each source's seeded order that tasks sum up apart


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target words of each source from (source, source_size), a row per source.

    Sources by code point, null last, have ``weights`` in turn and split ``share``
    times all words. None gets over ``most`` times its own words; the others share
    the excess by weight. With the sources in the order in which they reach their
    limit, the common level of words per weight is the largest of the levels that
    follow from taking the first 0, 1, 2, ... of them as full.
    """
    limit = most * F.col("source_size")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    everything = Window.partitionBy()
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def shard_quotas(targets: DataFrame, shards: int, block_words: int) -> DataFrame:
    """How many blocks of ``block_words`` each shard takes from each source.

    Blocks go to sources one by one by the highest quotient target / (2 n + 1), n
    being the blocks a source has (Sainte-Laguë). A longer run of this never takes
    a block back, so a shard's quotas are what its last block adds to the runs of
    the shards before. Seats whose quotient is surely high enough are counted, and
    only the few around the dividing quotient, two a source, are ranked.
    """
    run = Window.partitionBy("shard")
    seats_above = lambda quotient: F.floor((F.col("target") / quotient + 1) / 2)
    runs = (
        targets.where("target > 0")
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("shard"))
        .withColumn("total", F.sum("target").over(run))
        .withColumn("seats", F.round(F.col("total") * F.col("shard") / shards / block_words))
        .withColumn("spare", F.count("*").over(run) / 2 + 1)
        .withColumn(
            "sure",
            F.when(F.col("seats") > F.col("spare"), seats_above(F.col("total") / 2 / (F.col("seats") - F.col("spare"))))
            .otherwise(0)
            .cast("long"),
        )
        .withColumn("possible", seats_above(F.col("total") / 2 / (F.col("seats") + F.col("spare"))).cast("long"))
        .withColumn("open", F.col("seats") - F.sum("sure").over(run))
    )
    quotient = F.col("target") / (2 * F.col("seat") - 1)  # null where no seat is open to the source
    place = F.row_number().over(run.orderBy(quotient.desc_nulls_last(), F.col("source").asc_nulls_last()))
    seats = F.when(F.col("possible") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("possible")))
    ranked = (
        runs.select("*", F.explode_outer(seats).alias("seat"))
        .withColumn("wins", (F.col("seat").isNotNull() & (place <= F.col("open"))).cast("long"))
        .groupBy("source", "shard")
        .agg((F.first("sure") + F.sum("wins")).alias("run"))
    )
    earlier = F.lag("run", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return ranked.select("source", "shard", (F.col("run") - earlier).alias("blocks"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 16,
    block_words: int = 256,
    seed: int = 17,
) -> DataFrame:
    """How many words a mix takes of each document of ``docs`` (doc_id, text, source).

    Returns doc_id, text_hash, size (words), source_size, target (words wanted of
    the source), taken and shards, the words that each shard takes of the document.
    The documents of a source follow each other in an order that ``seed`` fixes, as
    often as needed, and are cut into equal blocks; each shard takes as many of these
    as its quota says, from where the shard before it stopped. So a document is
    taken whole, once or more, or not at all, but for the one where the last block
    ends. A null text has no words; a null source is a source; repeated documents
    count as often as they come; an empty table gives no rows.
    """
    sized = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), WORD_GAP), "")).cast("long").alias("size"),
            F.xxhash64("text").alias("text_hash"),
        ),
        "sized",
    ).withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
    sized = sized.withColumn("stretch", F.pmod("place", F.lit(STRETCHES)))
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    targets = source_targets(
        stretches.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most
    )
    targets = stored(targets, "targets")
    limit = (most * F.col("source_size")).cast("long")
    same_source = F.col("source").eqNullSafe(F.col("from"))
    in_turn = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        shard_quotas(targets, shards, block_words)
        .withColumn("until", F.sum("blocks").over(in_turn) * block_words)
        .groupBy(F.col("source").alias("from"))
        .agg(F.sort_array(F.collect_list("until")).alias("cuts"))
    )
    nothing_taken = F.array_repeat(F.lit(0).cast("long"), shards)
    plan = targets.join(cuts, same_source, "left").select(
        F.col("source").alias("from"), "source_size", "target",
        F.transform(F.coalesce("cuts", nothing_taken), lambda until: F.least(until.cast("long"), limit)).alias("cuts"),
    )
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("stretch_start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    starts = stored(
        stretches.join(plan, same_source).select(
            "from", F.col("stretch").alias("part"), "stretch_start", "source_size", "target", "cuts"
        ),
        "stretches",
    )
    running = Window.partitionBy("source", "stretch").orderBy("place", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("end", F.sum("size").over(running))
    joined = placed.join(starts, same_source & (F.col("stretch") == F.col("part")))
    start = F.col("stretch_start") + F.col("end") - F.col("size")
    until_here = lambda cut: sum(  # words of the document before a cut, over all times that its source comes round
        F.greatest(F.lit(0), F.least(F.col("size"), cut - start - turn * F.col("source_size"))) for turn in range(ceil(most))
    )
    by_shard = F.transform("before", lambda words, k: words - F.when(k > 0, F.get("before", k - 1)).otherwise(0))
    return (
        joined.withColumn("before", F.transform("cuts", until_here))
        .select(
            "doc_id", "text_hash", "size", "source_size", "target",
            F.element_at("before", -1).cast("long").alias("taken"), by_shard.alias("shards"),
        )
    )


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    return F.array_join(F.slice(F.split(text, WORD_END), F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a document taken
    more than once comes as often, the last time cut after its last taken word. Equal
    rows cannot be told apart and are taken alike, as the most taken of them."""
    shares = mix_sources(docs, **options).where("taken > 0").groupBy("doc_id", "text_hash").agg(
        F.max("size").alias("size"), F.max("taken").alias("taken")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    size, taken = F.col("size"), F.col("taken")
    times = F.sequence(F.lit(1), F.ceil(taken / size))
    words = F.least(size, taken - (F.col("time") - 1) * size)
    text = F.when(words < size, first_words(F.col("doc.text"), words)).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "int"))}
    return (
        rows.join(shares, rows["id"].eqNullSafe(shares["doc_id"]) & (rows["hash"] == shares["text_hash"]))
        .select("doc", "size", "taken", F.explode(times).alias("time"))
        .select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
    )
