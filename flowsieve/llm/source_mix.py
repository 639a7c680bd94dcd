"""Mix the documents of several sources to target weights, in blocks of equal token counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.texts import word_count
from flowsieve.session import checkpoint

#: Parts of a document that its share in a mix is counted in, so that sums are exact.
UNIT = 1 << 20
#: Blocks that a shard holds on average at least, so that rounding to whole blocks matters little.
SHARD_BLOCKS = 64
#: Documents of similar size are counted in so many parts, so none of them has to meet in one task.
PARTS = 256


def cyclic_weights(docs: DataFrame, weights: Sequence[float], source: str = "source") -> DataFrame:
    """Give the sources, by code point and null last, these weights in turn: columns source and weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    return docs.select(F.col(source).alias("source")).distinct().select("source", F.get(F.array(*map(F.lit, weights)), place).cast("double").alias("weight"))


def capped_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: tokens of each source, by weight, but at most ``most`` times its size.

    What a full source can't take goes to the others by weight until none is
    above its limit. With sources sorted by limit over weight, the full ones are
    the first few, and the tokens for each unit of weight follow from sums over
    those before a source and those after it.
    """
    order = Window.orderBy("full_at", F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.lit(most) * F.col("size")
    level = (F.sum("size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.nullif(F.sum("weight").over(after), F.lit(0.0))
    return (
        sources.withColumn("full_at", F.coalesce(limit / F.nullif("weight", F.lit(0.0)), F.lit(math.inf)))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("weight") > 0, F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit))).otherwise(0.0))
        .drop("full_at", "level")
    )


def apportion(rows: DataFrame, weight: str, seats: Column, by: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Add ``quota``: ``seats`` whole blocks shared out by the Sainte-Lague method within each group ``by``.

    Every block goes to the row with the highest quotient weight / (2 * quota + 1).
    Rounding each row's share of slightly fewer and slightly more seats bounds
    its quota from both sides, so only about two quotients a row need ranking,
    however many blocks there are. ``key`` tells the rows of a group apart and
    breaks ties.
    """
    group = Window.partitionBy(*by)
    part = F.col(weight) / F.nullif(F.sum(weight).over(group), F.lit(0.0))
    slack = F.count("*").over(group) / 2
    rounded = lambda n: F.coalesce(F.floor(part * n + 0.5), F.lit(0)).cast("long")
    bounded = rows.withColumns({"seats": seats.cast("long"), "low": rounded(F.greatest(seats - slack, F.lit(0.0))), "high": rounded(seats + slack)})
    bounded = bounded.withColumn("open", F.col("seats") - F.sum("low").over(group))
    steps = F.when(F.col("high") > F.col("low"), F.sequence(F.col("low") + 1, F.col("high")))
    ranked = bounded.withColumn("step", F.explode_outer(steps)).withColumn("quotient", F.col(weight) / (2 * F.col("step") - 1))
    best = group.orderBy(F.col("quotient").desc_nulls_last(), *(F.col(k).asc_nulls_last() for k in key), "step")
    won = ranked.withColumn("won", (F.col("step").isNotNull() & (F.row_number().over(best) <= F.col("open"))).cast("long"))
    return won.groupBy(*rows.columns, "low").agg(F.sum("won").alias("won")).withColumn("quota", F.col("low") + F.col("won")).drop("low", "won")


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 3.0, block: int = 64, seed: int = 404, id: str = "doc_id", text: str = "text", source: str = "source",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Choose how many words of each document a mix of ``share`` times all words takes.

    ``weights`` has a row (source, weight) for each source; others weigh 0.
    Blocks of ``block`` words are shared out to the sources, then to each
    source's shards, by the Sainte-Lague method. A shard lays its documents end
    to end in an order drawn from ``seed`` and gives its first blocks, starting
    over at its end, so a document repeats at most ``most`` times. A source splits
    into as many shards as the square root of its row count, so neither a shard
    nor the list of shards gets large, but into fewer if they would hold less than
    ``SHARD_BLOCKS`` blocks: a small source reaches its target too.

    Returns one row per row of ``docs``: the id, source, ``size`` (words; 0 for
    null texts), ``source_size``, ``target`` (its source's) and ``taken`` (words,
    repeats counted), then the columns of ``docs`` named in ``carry``. Null sources form one source. The same rows and seed give
    the same mix.
    """
    sized = checkpoint(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"), *carry))
    shards = F.greatest(F.lit(1), F.least(F.ceil(F.sqrt(F.count("*"))), F.floor(F.sum("size") / (SHARD_BLOCKS * block)))).cast("long")
    shards = checkpoint(sized.groupBy(F.col("source").alias("split_source")).agg(shards.alias("shards")))
    sized = sized.join(shards, F.col("source").eqNullSafe(F.col("split_source"))).withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "id"), "shards")).drop("split_source", "shards")

    by_shard = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    known = weights.select(F.col("source").alias("named"), "weight")
    sources = by_shard.groupBy("source").agg(F.sum("shard_size").alias("size"))
    sources = sources.join(known, F.col("source").eqNullSafe(F.col("named")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    targets = capped_targets(sources, share, most)
    quotas = apportion(targets, "target", F.round(F.sum("target").over(Window.partitionBy()) / block), [], ["source"])

    plan = quotas.select(F.col("source").alias("named"), F.col("size").alias("source_size"), "target", F.col("quota").alias("blocks"))
    split = by_shard.join(plan, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    split = apportion(split, "shard_size", F.col("blocks"), ["source"], ["shard"])
    split = split.select(
        F.col("source").alias("named"), F.col("shard").alias("part"), "source_size", "target", "shard_size",
        F.least(F.col("quota") * block, F.floor(F.col("shard_size") * F.lit(most))).alias("words"),
    )

    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = sized.withColumn("start", F.coalesce(F.sum("size").over(line), F.lit(0)))
    joined = laid.join(split, F.col("source").eqNullSafe(F.col("named")) & (F.col("shard") == F.col("part")))
    rounds = F.coalesce(F.expr("words div nullif(shard_size, 0)"), F.lit(0))
    rest = F.col("words") - rounds * F.col("shard_size")
    taken = F.col("size") * rounds + F.greatest(F.lit(0), F.least(rest - F.col("start"), F.col("size")))
    return joined.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", taken.cast("long").alias("taken"), *carry)


def whole_documents(mixed: DataFrame, seed: int = 404, id: str = "doc_id", source: str = "source") -> DataFrame:
    """Add ``copies``: how many times a mix of whole documents holds each one.

    ``mixed`` has the columns of :func:`mix_sources`. Rounding each document by
    itself would drop a source of which less than half is taken. Here a source's
    documents lie end to end by size, each as long as the part of it that is
    taken, and one comes as often as it covers a mark; marks are one whole
    document apart, from a start drawn from ``seed``. So a document comes as
    often as it is taken on average, and a source's words differ from those
    taken by little more than a document.
    """
    part = F.coalesce(F.round(F.col("taken") * UNIT / F.nullif("size", F.lit(0))), F.lit(0)).cast("long")
    place = F.struct(F.round(4 * F.log2(F.col("size") + 1)).cast("int").alias("level"), F.pmod(F.xxhash64(F.lit(seed + 2), id), F.lit(PARTS)).alias("part"))
    laid = checkpoint(mixed.select("*", part.alias("length"), place.alias("place")))

    before = Window.partitionBy("named").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "named"), F.lit(UNIT))
    sums = laid.groupBy(F.col(source).alias("named"), "place").agg(F.sum("length").alias("sum"))
    starts = sums.select("named", F.col("place").alias("at"), (first + F.coalesce(F.sum("sum").over(before), F.lit(0))).alias("start"))

    line = Window.partitionBy(source, "place").orderBy("size", id).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = laid.withColumn("end", F.sum("length").over(line)).join(starts, F.col(source).eqNullSafe(F.col("named")) & (F.col("place") == F.col("at")))
    copies = F.expr(f"(start + end) div {UNIT} - (start + end - length) div {UNIT}")
    return ends.select(*mixed.columns, copies.alias("copies"))
