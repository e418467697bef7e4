"""A uniform random shuffle into shards of exact sizes.

Rows are dealt to blocks by a hash. One draw from the multivariate
hypergeometric distribution says how many rows of each block go to each shard,
exactly as a uniform shuffle of all rows would. Each block permutes its rows and
cuts them by these counts; after the exchange every shard permutes what it got.

All this is settled on hashes of the rows. The rows themselves move once, to meet
their places.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.staging import staged

#: Blocks that rows are dealt to, at least, and rows that a block or a part of a shard aims at beyond that.
BLOCKS, BLOCK_ROWS = 1024, 1 << 22


def _drawn(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Hypergeometric draw: how many of `draws` things out of good and bad ones are good."""
    total = good + bad
    if total < 10**9:
        return int(rng.hypergeometric(good, bad, draws)) if total else 0
    # Beyond numpy's range: probabilities follow from one another, starting at the likeliest number. What lies
    # twelve standard deviations away is less likely than a double can tell from nothing.
    likeliest = (draws + 1) * (good + 1) // (total + 2)
    far = 10 + int(12 * (draws * (good / total) * (bad / total) * ((total - draws) / (total - 1))) ** 0.5)
    least, most = max(0, draws - bad, likeliest - far), min(good, draws, likeliest + far)
    n = np.arange(least, most, dtype=np.float64)
    steps = np.log((good - n) * (draws - n)) - np.log((n + 1) * (n + 1 + float(bad - draws)))
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    up_to = np.cumsum(np.exp(chances - chances.max()))
    return least + int(np.searchsorted(up_to, rng.random() * up_to[-1], side="right"))


def communication_matrix(block_rows: list[int], shard_rows: list[int], seed: int) -> np.ndarray:
    """Rows that each block sends to each shard; rows and columns sum to the given sizes."""
    rng = np.random.default_rng(seed)
    free = list(shard_rows)
    out = np.zeros((len(block_rows), len(shard_rows)), dtype=np.int64)
    for i, left in enumerate(block_rows):
        others = sum(free)
        for j, room in enumerate(free):
            others -= room
            out[i, j] = n = _drawn(rng, room, others, left)
            free[j] -= n
            left -= n
    return out


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`rows` with `shard` (0 to shards - 1) and `slot`, the row's place in its shard.

    Shard sizes differ by one at most, slots run from 0 without gaps, and a
    rerun gives the same answer. Existing columns named `shard` or `slot` are
    replaced. Repeated rows count one by one; an empty table stays empty.

    The driver holds a count for every block, some million rows, and a matrix of
    blocks and shards.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    names = rows.columns
    rows = rows.select(F.struct("*").alias("_row"))
    rows = rows.withColumn("_key", F.xxhash64(F.to_json("_row"), F.lit(seed)))
    keys = staged(rows.select("_key"), "row_keys")
    total = keys.count()
    blocks = max(BLOCKS, -(-total // BLOCK_ROWS))
    part_bits = max(BLOCKS, total // shards // BLOCK_ROWS).bit_length() - 1
    keys = keys.withColumn("_block", F.pmod("_key", F.lit(blocks)).cast("int"))

    counts = dict(keys.groupBy("_block").count().collect())
    sizes = [counts.get(b, 0) for b in range(blocks)]
    goal = [total // shards + (j < total % shards) for j in range(shards)]
    cuts = np.cumsum(communication_matrix(sizes, goal, seed), axis=1)
    cuts = spark.createDataFrame([(b, c.tolist()) for b, c in enumerate(cuts)],
                                 "_block int, _cuts array<long>")

    in_block = Window.partitionBy("_block").orderBy(F.xxhash64("_key", F.lit(1)), "_key")
    dealt = (keys.withColumn("_place", F.row_number().over(in_block))
             .join(F.broadcast(cuts), "_block")
             .withColumn("shard", F.size(F.filter("_cuts", lambda c: c < F.col("_place"))))
             .withColumn("_order", F.xxhash64("_key", F.lit(2)))
             .withColumn("_part", F.shiftrightunsigned("_order", 64 - part_bits))
             .select("shard", "_key", "_order", "_part"))

    # The place in a shard: rows in earlier parts of its random order, then the place in the part.
    parts = dealt.groupBy("shard", "_part").count()
    earlier = Window.partitionBy("shard").orderBy("_part")
    parts = parts.select("shard", "_part", (F.sum("count").over(earlier) - F.col("count")).alias("_before"))
    in_part = Window.partitionBy("shard", "_part").orderBy("_order", "_key")
    place = F.struct("shard", (F.col("_before") + F.col("_place") - 1).alias("slot"))
    places = (dealt.withColumn("_place", F.row_number().over(in_part))
              .join(parts, ["shard", "_part"])
              .groupBy("_key").agg(F.array_sort(F.collect_list(place)).alias("_places")))

    # Rows that are equal in all columns share a key and take its places in turn.
    turn = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    placed = (rows.withColumn("_turn", turn).join(places, "_key")
              .withColumn("_place", F.get("_places", F.col("_turn") - 1)))
    return placed.select(*(F.col("_row").getField(n).alias(n) for n in names), "_place.shard", "_place.slot")
