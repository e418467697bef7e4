"""Groups of near-duplicate documents by circulant MinHash and exact comparison.

Documents are sets of word shingles. A signature has many coordinates but only
two permutations: one spreads the shingles over a circle, the other gives each
place its rank, and turning it by one step gives the next coordinate. Documents
that agree in a band of coordinates share a bucket.

Groups are found without comparing all pairs of a bucket:

1. Equal sets become one node.
2. Every member of a bucket is compared with the bucket's first document.
3. Buckets that still hold several groups, for instance of documents that quote
   one passage, are settled exactly: two sets that are similar enough share one
   of their rarest shingles, early enough that the rest can still overlap. Only
   such pairs from different groups are compared.

Every link is confirmed on the full sets. Two documents at the threshold itself
miss each other in all bands once in 200,000 times, more similar ones more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from slotcast.llm.components import components
from slotcast.llm.staging import staged
from slotcast.llm.words import hashed_words, mix

SHINGLE_WORDS = 5
#: Two sets are linked if 100 times their intersection is at least this many times their union.
SIMILAR_PERCENT = 75
BANDS, BAND_ROWS = 45, 5
#: Counters that order shingles by how common they are.
COUNTERS = 1 << 20

_STEPS = np.array([pow(0xA24BAED4963EE407, i, 1 << 64) for i in range(SHINGLE_WORDS)], dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text of fewer than five words is one shingle; null and wordless texts have none.
    """
    for words in hashed_words(texts):
        hashes = words.hashes
        last = max(0, len(hashes) - SHINGLE_WORDS + 1)
        runs = np.zeros(last, dtype=np.uint64)
        for i, step in enumerate(_STEPS):
            runs += hashes[i:last + i] * step
        runs = mix(runs)
        bounds = words.bounds.tolist()
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(runs[start:end - SHINGLE_WORDS + 1])
            else:
                short = hashes[start:end] * _STEPS[:end - start]
                yield mix(short.sum(keepdims=True) + _STEPS[end - start:][:1]) if len(short) else short


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of `BANDS * BAND_ROWS` coordinates for every set; none may be empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    places = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32) * np.uint32(0x85EBCA6B)
    ranks, high = np.empty_like(places), np.empty_like(places)
    out = np.empty((BANDS * BAND_ROWS, len(sets)), dtype=np.uint32)
    for turn, least in enumerate(out):
        np.add(places, np.uint32(turn * 0x85EBCA6B & 0xFFFFFFFF), out=ranks)
        np.right_shift(ranks, np.uint32(15), out=high)
        np.bitwise_xor(ranks, high, out=ranks)
        np.multiply(ranks, np.uint32(0xC2B2AE35), out=ranks)
        np.minimum.reduceat(ranks, starts, out=least)
    return out.T


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key per set and band."""
    bands = signatures(sets).reshape(len(sets), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys.view(np.int64)


def _in_groups(sets: Iterator[np.ndarray], size: int = 1 << 16) -> Iterator[list[np.ndarray]]:
    group, held = [], 0
    for s in sets:
        group.append(s)
        held += len(s)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles, a 128-bit name of the set, and band keys."""
    for batch in batches:
        ids, done = batch.column("id"), 0
        for sets in _in_groups(shingle_sets(batch.column("text"))):
            names = np.array([[mix(s).sum(), mix(s ^ _STEPS[1]).sum()] for s in sets],
                             dtype=np.uint64).view(np.int64)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = _band_keys([sets[i] for i in full]) if full else np.zeros((0, BANDS), np.int64)
            ends = np.zeros(len(sets) + 1, dtype=np.int32)
            ends[1:][full] = BANDS
            yield pa.RecordBatch.from_arrays(
                [ids.slice(done, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(names[:, 0]), pa.array(names[:, 1]),
                 pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32), pa.array(keys.ravel()))],
                ["id", "n_shingles", "name", "name2", "bands"])
            done += len(sets)


@F.arrow_udf(BooleanType())
def similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts' full sets are similar enough."""
    def both(x: np.ndarray, y: np.ndarray) -> bool:
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return shared > 0 and 100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared)
    return pa.array(map(both, shingle_sets(a), shingle_sets(b)), pa.bool_())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .filter(similar("text_a", "text_b")).select("a", "b"))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for sets in _in_groups(shingle_sets(batch.column("text"))):
            counts += np.bincount(_slots(np.concatenate(sets)), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _rare_pairs(unsettled: DataFrame) -> DataFrame:
    """Pairs (a, b) from different groups that may still be similar; none that is gets lost.

    `unsettled` has `id, text, group`. A set's shingles are taken from rare to
    common in one order for all sets. Similar sets share a shingle among the
    first quarter of each, and after the first shared one both have enough left
    to reach the overlap that their sizes ask for.
    """
    spark = unsettled.sparkSession
    counts = np.zeros(COUNTERS, dtype=np.int64)
    totals = (unsettled.select("text").mapInArrow(_counted, "slot long, n long")
              .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    common = spark.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, groups = batch.column("id"), batch.column("group")
            for i, s in enumerate(shingle_sets(batch.column("text"))):
                n = len(s)
                first = n - -(-SIMILAR_PERCENT * n // 100) + 1 if n else 0
                order = np.lexsort((s, common.value[_slots(s)]))[:first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s[order].view(np.int64)), pa.array(n - np.arange(first)),
                     pa.array(np.full(first, n)), ids.take(pa.array([i] * first, pa.int64())),
                     groups.take(pa.array([i] * first, pa.int64()))],
                    ["shingle", "rest", "n", "id", "group"])

    rare = staged(unsettled.mapInArrow(
        rarest, "shingle long, rest long, n long, id long, group long"), "rare_shingles")
    a, b = rare.alias("a"), rare.alias("b")
    enough = ((100 + SIMILAR_PERCENT) * F.least("a.rest", "b.rest")
              >= SIMILAR_PERCENT * (F.col("a.n") + F.col("b.n")))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle"))
                   & (F.col("a.group") < F.col("b.group")) & enough)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id, n_shingles, component_id, kept` for every document.

    `component_id` is the smallest id that links lead to, the document's own
    included; `kept` marks that document. Ids are whole numbers and name one text
    each; rows that repeat an id and its text get the same answer. Rows without
    an id join the group of an equal text, or else none and are kept. Texts that
    are null or have no words link with nothing.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = staged(docs.mapInArrow(
        _fingerprints, "id long, n_shingles long, name long, name2 long, bands array<long>"), "fingerprints")
    nodes = staged(prints.filter("n_shingles > 0 and id is not null").groupBy("name", "name2")
                   .agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "nodes")

    entries = nodes.select("id", F.explode("bands").alias("bucket"))
    shared = staged(entries.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .filter("first < last").select("bucket", "first"), "buckets")
    members = staged(entries.join(shared, "bucket"), "members")
    with_first = members.filter("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()

    ids = members.select("id").distinct()
    texts = staged(docs.join(ids, "id").dropDuplicates(["id"]), "texts")
    links = staged(_confirmed(with_first, texts), "links")

    grouped = members.join(components(links), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("group"))
    several = (grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .filter("low < high").select("bucket"))
    unsettled = staged(grouped.join(several, "bucket").select("id", "group").distinct()
                       .join(texts, "id"), "unsettled")
    more = staged(_confirmed(_rare_pairs(unsettled), texts), "links")

    found = nodes.select("name", "name2", "id").join(components(links.union(more)), "id", "left")
    found = staged(found.select("name", "name2", F.coalesce("component", "id").alias("component_id")), "groups")
    answer = prints.drop("bands").join(found, ["name", "name2"], "left")
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), "id")
    return answer.select("id", "n_shingles", component.alias("component_id"),
                         (component.isNull() | F.coalesce(component == F.col("id"), F.lit(False))).alias("kept"))
