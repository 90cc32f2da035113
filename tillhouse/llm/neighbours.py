"""Approximate nearest neighbour search using collision counting with query-centred buckets.

The method is from Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). The index is one
sorted array per random projection. A vector collides with a query in a projection if it falls in
the bucket centred on the query's projected value. Vectors with enough collisions are scored
exactly. Virtual rehashing widens the buckets, without rebuilding the index, until the search radius
covers the k-th best vector found.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard and searches it for one block, and the top results of all shards are merged.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.operators.joins import column
from tillhouse.operators.ranking import top_n_per_group

# Half the width of a bucket, in standard deviations of the projected search radius.
BUCKET_HALF_WIDTH = 1.5
# Initial search radius on the unit sphere, and its maximum growth per rehashing round.
INITIAL_RADIUS = 0.5
RADIUS_GROWTH_FACTOR = 1.5
QUERY_BATCH_SIZE = 64


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.98,
    projections: int = 128,
    shard_rows: int = 8192,
    block_rows: int = 8192,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, the vector's id and ``score``, the inner product of the
    original vectors in double precision. Ties go to the smaller id. Each true neighbour is found
    with a probability of at least ``recall``; with ``k`` candidates or fewer, all are returned.

    Ids are integers. Rows with a null id are skipped, as are vectors that are null, empty or zero
    or have a null or non-finite component. Only vectors of the same dimension are compared. For
    duplicate ids, the vector that sorts last is used. If either input is empty, so is the result.
    Other columns are ignored.
    """
    if not 0 < recall < 1 or not 0 < projections < 256:
        raise ValueError(
            "recall must lie between 0 and 1, and projections between 1 and 255"
        )
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    threshold = collision_threshold(projections, recall)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block) and k > 0):
            return _build_result_table(np.empty(0, int), np.empty(0, int), np.empty(0))
        shard, block = shard.sort_by("id"), block.sort_by("id")
        index = CollisionIndex(
            shard["id"].to_numpy(), _to_matrix(shard), projections, seed
        )
        batches = (
            block.slice(offset, QUERY_BATCH_SIZE)
            for offset in range(0, len(block), QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            index.search(batch["id"].to_numpy(), _to_matrix(batch), k, threshold)
            for batch in batches
        )

    def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
        keyed_vectors = _select_valid_vectors(df, id_col, vector_col).select(
            "*",
            size("vector").alias("length"),
            shard.alias("shard"),
            block.alias("block"),
        )
        # Each group is compute-heavy relative to its data size, so partitions must not be coalesced.
        group_keys = ["length", "shard", "block"]
        return keyed_vectors.repartition(
            min(4 * num_shards * num_blocks, 100_000), *group_keys
        ).groupBy(*group_keys)

    vector_groups = group_by_shard_and_block(
        vectors, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
    )
    query_groups = group_by_shard_and_block(
        queries, _explode_partition_ids(num_shards), _hash_partition_id(num_blocks)
    )
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id long, id long, score double"
    )
    top_k = top_n_per_group(candidates, ["query_id"], [desc("score"), "id"], k, "rank")
    return top_k.select("query_id", "rank", col("id").alias(id_col), "score")


def collision_threshold(projections: int, recall: float) -> int:
    """Return the collision count a vector at the search radius reaches with probability ``recall``."""
    collision_prob = 2 * NormalDist().cdf(BUCKET_HALF_WIDTH) - 1
    tail_prob = 0.0
    for count in range(projections, 0, -1):
        combinations = math.comb(projections, count)
        tail_prob += (
            combinations
            * collision_prob**count
            * (1 - collision_prob) ** (projections - count)
        )
        if tail_prob >= recall:
            return count
    return 0


class CollisionIndex:
    """Index of sorted random projections for one shard of vectors, supplied in id order.

    Vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate,
    which is zero for queries. This reduces maximum inner product search to nearest neighbour search.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self.ids, self.vectors = ids, vectors
        norms = _compute_norms(vectors)
        self.scale = norms.max()
        augmented = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.directions = _generate_random_directions(
            projections, augmented.shape[1], seed
        )
        projected = self.directions @ augmented.T
        self.sorted = np.sort(projected, axis=1)
        self.places = (
            projected.argsort(axis=1)
            .argsort(axis=1)
            .astype(np.min_scalar_type(len(ids)))
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, threshold: int
    ) -> pa.Table:
        norms = _compute_norms(queries)
        centres = self.directions[:, :-1] @ (queries / norms[:, None]).T
        seen = query_ids[:, None] == self.ids
        top_k = [(np.empty(0, int), np.empty(0))] * len(query_ids)
        radius = np.full(len(query_ids), INITIAL_RADIUS)
        active = np.arange(len(query_ids))
        while len(active):
            collisions = self._collisions(
                centres[:, active], BUCKET_HALF_WIDTH * radius[active]
            )
            is_new_candidate = (collisions >= threshold) & ~seen[active]
            seen[active] |= is_new_candidate
            kth_distance = np.full(len(active), np.inf)
            for i, query_idx in enumerate(active):
                candidates = np.flatnonzero(is_new_candidate[i])
                top_k[query_idx] = self._verify(
                    queries[query_idx], candidates, top_k[query_idx], k
                )
                if len(scores := top_k[query_idx][1]) == k:
                    kth_distance[i] = math.sqrt(
                        max(2 - 2 * scores[-1] / norms[query_idx] / self.scale, 0)
                    )
            needs_rehash = (kth_distance > radius[active]) & ~seen[active].all(axis=1)
            radius[active] = np.minimum(
                radius[active] * RADIUS_GROWTH_FACTOR, kth_distance
            )
            active = active[needs_rehash]
        neighbour_ids, scores = zip(*top_k)
        repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
        return _build_result_table(
            repeated_query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)
        )

    def _collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Count the projections in which each vector falls within each query's bucket."""
        counts = np.zeros((centres.shape[1], len(self.ids)), np.uint8)
        for values, ranks, centre in zip(self.sorted, self.places, centres):
            start = values.searchsorted(centre - half_widths).astype(ranks.dtype)[
                :, None
            ]
            end = values.searchsorted(centre + half_widths, "right").astype(
                ranks.dtype
            )[:, None]
            # Unsigned subtraction wraps around, so one comparison checks both bounds.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts

    def _verify(
        self, query: np.ndarray, candidates: np.ndarray, top_k: tuple, k: int
    ) -> tuple:
        """Score the candidates exactly and return the updated top ``k`` ids and scores."""
        if not len(candidates):
            return top_k
        ids = np.concatenate([top_k[0], self.ids[candidates]])
        scores = np.concatenate(
            [top_k[1], (self.vectors[candidates] * query).sum(axis=1)]
        )
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _generate_random_directions(count: int, dim: int, seed: int) -> np.ndarray:
    """Generate Gaussian directions, orthogonalised in blocks to reduce collision count variance."""
    rng = np.random.default_rng(seed)
    shape = (dim, min(dim, count))
    orthogonal_blocks = [
        np.linalg.qr(rng.normal(size=shape))[0].T for _ in range(-(-count // dim))
    ]
    return np.vstack(orthogonal_blocks)[:count] * np.sqrt(
        rng.chisquare(dim, (count, 1))
    )


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_vectors = df.select(
        column(id_col).cast("bigint").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_vectors = typed_vectors.filter(col("id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _build_result_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "id": ids, "score": scores})
