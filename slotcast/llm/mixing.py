"""Mixes sources to target weights in equal-sized blocks of words.

Sources get targets by weight, capped at a number of repeats. Equal-sized blocks
are then apportioned by highest quotients target / (2k + 1), which gives every
source an integer number of blocks in every shard of the mix. Each source lays
its documents out in a seeded random order, and the shards take their blocks one
after another, going round again if the quotas are larger than the source.

Everything is built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.staging import staged

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 64
SHARDS = 8
#: Each source's random order is cut into this many parts, so no task holds a whole source.
PARTS = 1024


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Add `source_no` and `target` to one row per source with `source` and `source_size`.

    Sources sorted by code point, null last, get the weights in turn and
    together `share` of all words. A target stops at `repeats` times its
    source, and the others take up the excess by weight until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rated = (sizes.withColumn("source_no", F.row_number().over(by_name))
             .withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)),
                                         F.pmod(F.col("source_no") - 1, F.lit(len(weights)))))
             .withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
             .withColumn("stops_at", F.col("limit") / F.col("weight")))
    # Words per unit of weight grow until the sources' limits stop them one by one, in this order.
    # `level` is what a source and all after it get if exactly those before it have stopped.
    by_stop = Window.orderBy("stops_at", "source_no")
    this_and_after = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(float(min(share, repeats)))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(this_and_after))
    rated = rated.withColumn("level", level)
    holds = F.col("level") <= F.col("stops_at")
    level = F.min_by(F.when(holds, F.col("level")),
                     F.when(holds, F.struct("stops_at", "source_no"))).over(everything)
    return (rated.withColumn("target", F.least("limit", F.coalesce(F.col("weight") * level, "limit")))
            .drop("weight", "limit", "stops_at", "level"))


def shard_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """Blocks that every source gives to every shard: `source_no, shard, blocks`.

    Seats by highest quotients never shrink when the house grows, so a shard's
    quota is the apportionment up to this shard less the one before. With n
    sources, all but about 2n seats of a house are certain from the shares
    alone; only the last quotients are compared.
    """
    house = Window.partitionBy("shard")
    shares = (targets.filter("target > 0")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .withColumn("total", F.sum("target").over(house))
              .withColumn("n", F.count("*").over(house))
              .withColumn("house", F.floor(F.round(F.col("total") / block_words)
                                           * (F.col("shard") + 1) / shards))
              .withColumn("share", F.col("target") / F.col("total") * F.col("house")))
    n, size, share = F.col("n"), F.col("house"), F.col("share")
    least = F.when(2 * size > n, F.floor(share / (1 + n / (2 * size - n)) + 0.5) - 1).otherwise(0)
    most = F.floor(share + share * n / (2 * F.greatest(size, F.lit(1))) + 0.5) + 1
    bounds = (shares.withColumn("certain", F.greatest(least, F.lit(0)).cast("long"))
              .withColumn("open", F.col("house") - F.sum("certain").over(house))
              .withColumn("seat", F.explode(F.sequence("certain", most.cast("long")))))
    by_quotient = house.orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc(), "source_no")
    won = (F.row_number().over(by_quotient) <= F.col("open")).cast("long")
    up_to = (bounds.withColumn("won", won).groupBy("source_no", "shard")
             .agg((F.first("certain") + F.sum("won")).alias("up_to")))
    one_before = F.lag("up_to", 1, 0).over(Window.partitionBy("source_no").orderBy("shard"))
    return up_to.select("source_no", "shard", (F.col("up_to") - one_before).alias("blocks"))


def mixed(rows: DataFrame, source: Column, size: Column, repeats: int = 2, seed: int = 0,
          block_words: int = BLOCK_WORDS, shards: int = SHARDS, **targets) -> DataFrame:
    """`rows` with `size`, `source_size`, `target`, `taken`, the words the mix takes, and `shard_words`.

    `taken` counts repeats and is never more than `repeats` times the size; the
    last block of a source may cut a document. Per source it adds up to the
    target within a block or so. `shard_words` says how many of these words go to
    each shard; per source and shard, that is the shard's quota of blocks.
    `copies` counts the document's uses, a cut one included; a document without
    words is used in full rounds only. The same rows and seed give the same mix;
    repeated rows count one by one; null sources form one source; columns of these
    names are replaced.
    """
    names = [n for n in rows.columns
             if n not in ("size", "source_size", "target", "taken", "shard_words", "copies")]
    rows = rows.select(F.struct(*names).alias("_row"), source.alias("source"), size.alias("size"),
                       F.xxhash64(F.to_json(F.struct(*names)), F.lit(seed)).alias("_order"))
    # A source's name as a join key that is never null.
    rows = (rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .withColumn("_part", F.shiftrightunsigned("_order", 54)))

    sums = staged(rows.groupBy("_source", "source", "_part").agg(F.sum("size").alias("part_size")),
                  "part_sizes")
    targeted = source_targets(sums.groupBy("_source", "source")
                              .agg(F.sum("part_size").alias("source_size")),
                              repeats=repeats, **targets)
    # Where each shard's blocks end in the source's order, counted on over the rounds.
    so_far = Window.partitionBy("source_no").orderBy("shard")
    ends = (shard_quotas(targeted, block_words, shards).withColumn("end", F.sum("blocks").over(so_far))
            .groupBy("source_no").agg(F.array_sort(F.collect_list("end")).alias("_ends")))
    most = F.col("source_size") * repeats
    quotas = (targeted.join(ends, "source_no", "left")
              .withColumn("_ends", F.coalesce("_ends", F.array_repeat(F.lit(0).cast("long"), shards)))
              .select("_source", "source_size", "target",
                      F.transform("_ends", lambda end: F.least(end * block_words, most)).alias("_ends"))
              .withColumn("_quota", F.element_at("_ends", -1)))
    earlier = Window.partitionBy("_source").orderBy("_part")
    parts = (sums.withColumn("_before", F.sum("part_size").over(earlier) - F.col("part_size"))
             .select("_source", "_part", "_before").join(quotas, "_source"))

    in_part = (Window.partitionBy("_source", "_part").orderBy("_order")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("_start", F.coalesce(F.sum("size").over(in_part), F.lit(0)))
              .join(parts, ["_source", "_part"])
              .withColumn("_start", F.col("_start") + F.col("_before")))
    rounds = F.when(F.col("source_size") > 0, F.expr("_quota div source_size")).otherwise(0)
    rest = F.col("_quota") - rounds * F.col("source_size") - F.col("_start")

    def words_before(end: Column) -> Column:
        """The document's words among the source's first `end`."""
        return sum((F.greatest(F.lit(0), F.least(end - F.col("_start") - turn * F.col("source_size"), "size"))
                    for turn in range(repeats)), F.lit(0)).cast("long")

    up_to = F.transform("_ends", words_before)
    shard_words = F.transform("_up_to", lambda n, i: n - F.when(i > 0, F.get("_up_to", i - 1)).otherwise(0))
    return placed.withColumn("_up_to", up_to).select(
        *(F.col("_row").getField(n).alias(n) for n in names), "size", "source_size", "target",
        F.element_at("_up_to", -1).alias("taken"), shard_words.alias("shard_words"),
        (rounds + F.when((rest > 0) & (F.col("size") > 0), 1).otherwise(0)).cast("int").alias("copies"))
