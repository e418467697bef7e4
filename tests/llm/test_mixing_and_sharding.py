"""Source targets, apportionment, and shuffles into exact shards."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.llm import mixing, sharding


def _targets(sizes):
    """Targets by sharing out again what sources above their limit leave over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        level = left / sum(weight[s] for s in free) if free else 0
        above = {s: 2.0 * sizes[s] for s in free if weight[s] * level > 2 * sizes[s]}
        if not above:
            return {**fixed, **{s: weight[s] * level for s in free}}
        fixed |= above


@pytest.mark.parametrize("sizes", [{"a": 1000, "b": 1000, "c": 1000}, {"a": 10, "b": 5000, "c": 300, None: 77, "": 0},
                                   {"x": 5}, {"a": 0, "b": 0}])
def test_targets_share_the_excess_until_none_is_above(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(_targets(sizes))


def test_quotas_are_the_highest_quotients(spark):
    targets = {1: 5200.0, 2: 640.0, 3: 630.0, 4: 90.0, 5: 31.0, 6: 0.0}
    rows = spark.createDataFrame(list(targets.items()), "source_no int, target double")
    got = np.zeros((7, 4), dtype=int)
    for r in mixing.shard_quotas(rows, block_words=64, shards=4).collect():
        got[r.source_no, r.shard] = r.blocks
    assert (got >= 0).all()
    house = round(sum(targets.values()) / 64)
    for shard in range(4):
        seats = dict.fromkeys(targets, 0)
        for _ in range(house * (shard + 1) // 4):
            best = max(targets, key=lambda s: (targets[s] / (2 * seats[s] + 1), -s))
            seats[best] += 1
        assert {s: got[s, :shard + 1].sum() for s in targets} == seats


def test_a_mix_meets_its_targets_and_limits(spark):
    rows = [(i, "w " * (i % 40), ("a", "b", "c", None)[i % 4]) for i in range(400)] + [(7, None, "a"), (7, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def mix():
        return mixing.mixed(docs, F.col("source"), mixing.word_count(F.col("text"))).orderBy("doc_id", "taken").collect()
    got = mix()
    assert got == mix() and len(got) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    assert all((r.copies > 0) == (r.taken > 0) for r in got if r.size)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= mixing.BLOCK_WORDS
    sizes = docs.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("source_size"))
    targets = mixing.source_targets(sizes)
    names = {r.source_no: r.source for r in targets.collect()}
    quotas = {(names[r.source_no], r.shard): r.blocks * mixing.BLOCK_WORDS for r in mixing.shard_quotas(targets).collect()}
    for source in names.values():
        words = np.sum([r.shard_words for r in got if r.source == source], axis=0)
        whole = np.cumsum([quotas[source, shard] for shard in range(mixing.SHARDS)])
        limit = 2 * next(r.source_size for r in got if r.source == source)
        assert np.cumsum(words).tolist() == np.minimum(whole, limit).tolist()
    assert all(sum(r.shard_words) == r.taken for r in got)
    assert mixing.mixed(docs.limit(0), F.col("source"), F.lit(1).cast("long")).count() == 0


def test_large_draws_follow_the_exact_distribution():
    rng = np.random.default_rng(8)
    good, bad, draws = 3 * 10**9, 5 * 10**9, 40
    # With so few draws from so many, the number of good ones is binomial to nine digits.
    chance = [math.comb(draws, k) * (3 / 8) ** k * (5 / 8) ** (draws - k) for k in range(draws + 1)]
    got = np.bincount([sharding._drawn(rng, good, bad, draws) for _ in range(20_000)], minlength=draws + 1) / 20_000
    assert np.abs(got - chance).max() < 0.012
    many = [sharding._drawn(rng, 10**12, 3 * 10**12, 10**9) for _ in range(300)]
    spread = (10**9 * 0.25 * 0.75) ** 0.5
    assert abs(np.mean(many) - 250_000_000) < 5 * spread / 300**0.5 and abs(np.std(many) / spread - 1) < 0.2
    assert sharding._drawn(rng, 2 * 10**9, 0, 7) == 7 and sharding._drawn(rng, 0, 2 * 10**9, 7) == 0


def test_the_matrix_has_the_right_sums_and_mean():
    blocks, shards = [40, 0, 7, 53], [34, 33, 33]
    draws = np.array([sharding.communication_matrix(blocks, shards, seed) for seed in range(3000)])
    assert (draws.sum(axis=2) == blocks).all() and (draws.sum(axis=1) == shards).all() and (draws >= 0).all()
    assert np.abs(draws.mean(axis=0) - np.outer(blocks, shards) / 100).max() < 0.2
    large = sharding.communication_matrix([3 * 10**9, 10**9], [2 * 10**9, 2 * 10**9], 0)
    assert large.sum(axis=0).tolist() == [2 * 10**9] * 2


def test_shards_are_exact_and_slots_gapless(spark):
    rows = spark.createDataFrame([(i // 2, None if i % 5 else "t", "own") for i in range(203)], "doc_id long, text string, slot string")
    got = sharding.shard_rows(rows, 8)
    assert got.columns == ["doc_id", "text", "shard", "slot"]
    got = got.collect()
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(8)]
    assert sorted(map(len, slots)) == [25] * 5 + [26] * 3 and all(s == list(range(len(s))) for s in slots)
    again = sharding.shard_rows(rows.repartition(5), 8).collect()
    assert sorted(got, key=str) == sorted(again, key=str)
    assert sharding.shard_rows(rows.limit(0), 8).count() == 0
