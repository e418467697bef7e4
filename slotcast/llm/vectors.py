"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Every vector belongs to the cell of its nearest centre. Two vectors at the
threshold are close, so a neighbour from another cell lies near the border: the
difference of its cosines to the two centres is at most the vectors' distance
times the centres' distance. Such vectors are visitors in the cell, which makes
the comparison within cells exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.components import components
from slotcast.llm.staging import staged

SIMILAR = 0.98
#: Vectors that the centres are fitted on, or eight for every cell if those are more. Every vector is
#: then assigned to a cell.
SAMPLE = 20_000
#: Vectors of one label per cell that the number of cells aims at. Beyond its square, cells and vectors
#: per cell grow alike, which keeps the work of assigning and comparing in balance.
CELL_ROWS = 4096
#: Cosines between vectors and centres that a task works out at a time.
COSINES = 1 << 22
#: Vectors on either side of one matrix product.
BLOCK_ROWS = 2048


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Unit centres such that every vector has a high cosine with its nearest one."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def unit_vectors(vectors: pa.Array) -> list[bytes | None]:
    """Each vector at length one, as the bytes of its double-precision parts; null if it isn't usable.

    Null and empty vectors, vectors with null or non-finite parts, and vectors
    of length zero aren't usable.
    """
    out: list[bytes | None] = [None] * len(vectors)
    for i, v in enumerate(vectors):
        if v.is_valid and len(v.values) and not v.values.null_count:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            largest = np.abs(x).max()
            if np.isfinite(largest) and largest > 0:
                x = x / largest
                out[i] = (x / np.sqrt(x @ x)).tobytes()
    return out


def _block_links(block: pa.Table) -> pa.Table:
    """Compare a block's members with its references.

    Gives each member's number of linked vectors, and for every connected set a
    link from each vector to the smallest id instead of all its pairs.
    """
    is_member = block["member"].to_numpy()
    x = np.stack([np.frombuffer(v.as_py(), dtype=np.float64) for v in block["vector"]])
    ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
    a, b = ids[is_member], ids[~is_member]
    near = (x[is_member] @ x[~is_member].T >= SIMILAR) & (a[:, None] != b[None, :])
    linked = (near @ copies[~is_member]).astype(np.int64)

    near, a_near, b_near = near[near.any(axis=1)][:, near.any(axis=0)], a[near.any(axis=1)], b[near.any(axis=0)]
    a_least, b_least = a_near, b_near
    while len(a_near):
        none = np.iinfo(np.int64).max
        b_next = np.minimum(b_least, np.where(near, a_least[:, None], none).min(axis=0))
        a_next = np.minimum(a_least, np.where(near, b_next[None, :], none).min(axis=1))
        if (a_next == a_least).all() and (b_next == b_least).all():
            break
        a_least, b_least = a_next, b_next
    ends, least = np.concatenate([a_near, b_near]), np.concatenate([a_least, b_least])
    return pa.table({"id": np.concatenate([a, ends]), "linked": np.concatenate([linked, np.zeros_like(ends)]),
                     "to": pa.array([None] * len(a) + least.tolist(), pa.int64())})


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label") -> DataFrame:
    """`id, n_links, component_id, kept` for every vector.

    Vectors with the same label, which isn't null, are linked if their cosine is
    0.98 or more. `n_links` counts linked vectors, `component_id` is the smallest
    id that links lead to, and `kept` marks that vector. Unusable vectors link
    with nothing, and vectors of different lengths are never linked. Ids are whole
    numbers. Every row gives one row, also if ids repeat: rows that repeat an id
    and its vector link with each other. Rows without an id link with nothing.

    Equal vectors are compared as one, and crowded cells are compared in blocks
    that spread over tasks, so no task holds a whole cell.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                       F.col(label_column).cast("string").alias("label"))

    def normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(unit_vectors(batch.column("vector")), pa.binary())],
                ["id", "label", "vector"])

    units = staged(rows.mapInArrow(normalised, "id long, label string, vector binary"), "vectors")
    # From here to the end, `id` is a hash that stands for all rows with the same label and vector.
    distinct = staged(units.filter("label is not null and id is not null and vector is not null")
                      .groupBy("label", "vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
                      .withColumn("id", F.xxhash64("label", "vector")), "distinct_vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    cells = min(-(-largest // CELL_ROWS), max(CELL_ROWS, math.isqrt(largest)))
    sample = distinct.orderBy("id").limit(max(SAMPLE, 8 * cells)).select("vector").toArrow()["vector"].to_pylist()
    # Vectors of a length that the sample misses all go to one cell.
    centres = spark.sparkContext.broadcast({
        size: spherical_kmeans(np.stack([np.frombuffer(v) for v in sample if len(v) == size]), cells)
        for size in {len(v) for v in sample}})
    reach = np.sqrt(2 - 2 * SIMILAR) + 1e-9

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = np.array([len(v.as_py()) for v in vectors])
            for length in np.unique(lengths).tolist():
                same = np.flatnonzero(lengths == length)
                middle = centres.value.get(length, np.zeros((1, length // 8)))
                step = max(1, COSINES // len(middle))
                for rows in (same[i:i + step] for i in range(0, len(same), step)):
                    x = np.stack([np.frombuffer(vectors[i].as_py()) for i in rows.tolist()])
                    cosines = x @ middle.T
                    best = cosines.argmax(axis=1)
                    apart = np.sqrt(np.maximum(0, 2 - 2 * (middle[best] @ middle.T)))
                    behind = cosines[np.arange(len(x)), best][:, None] - cosines
                    row, cell = np.nonzero(behind <= reach * apart + 1e-7)
                    taken = batch.take(pa.array(rows[row]))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(best[row] == cell)],
                                                     [*batch.schema.names, "cell", "home"])

    placed = staged(distinct.mapInArrow(
        assigned, "label string, vector binary, least long, copies long, id long, cell long, home boolean")
        .withColumn("size", F.length("vector")), "cells")
    key = ["label", "size", "cell"]
    blocks = placed.groupBy(*key).agg(F.ceil(F.count_if("home") / BLOCK_ROWS).alias("member_blocks"),
                                      F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = placed.join(blocks, key)

    def side(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str, member: bool) -> DataFrame:
        """Each row goes to its own block on this side, once for every block on the other."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1)))
                .select(*key, "i", "j", "id", "copies", "vector", F.lit(member).alias("member")))

    members = side(placed.filter("home"), "i", "member_blocks", "j", "blocks", True)
    references = side(placed.filter("member_blocks > 0"), "j", "blocks", "i", "member_blocks", False)
    compared = staged(members.union(references).groupBy(*key, "i", "j").applyInArrow(
        _block_links, "id long, linked long, to long"), "vector_links")

    counts = compared.filter("to is null").groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = components(compared.filter("to is not null").select("id", "to"))
    found = staged(distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "vector", "least", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component")), "vector_groups")
    named = found.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = found.join(named, "component").select("label", "vector", "n_links", "component_id")
    has_id = F.col("id").isNotNull()
    return (units.join(linked, ["label", "vector"], "left")
            .select("id", F.when(has_id, F.col("n_links")).alias("n_links"),
                    F.when(has_id, F.coalesce("component_id", "id")).alias("component_id"))
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
