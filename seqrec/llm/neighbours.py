"""Approximate nearest neighbours by inner product, with query-aware collision counting (Huang et al. 2015).

Vectors are hash-partitioned into shards of bounded size, and a task searches one shard for one block of queries.
Each shard keeps one sorted array per random projection. A query centres a window on its own projection in each
array, and vectors that fall into enough windows are scored exactly. Virtual rehashing widens the windows until
their radius covers the k-th best vector found, so every true neighbour is found with a known probability.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
)

from seqrec.functions.batches import to_matrix
from seqrec.functions.columns import is_finite
from seqrec.functions.randomness import DEFAULT_SEED, random_bits, make_rng
from seqrec.llm.corpus import get_num_partitions, get_num_tasks
from seqrec.operators.groups import top_n_per_group
from seqrec.runtime import get_default_parallelism, materialize_measured

# Window half-width, in standard deviations of the projected offset of a vector at the search radius.
_WINDOW_DEVIATIONS = 1.4
_COLLISION_PROBABILITY = 2 * NormalDist().cdf(_WINDOW_DEVIATIONS) - 1
_RADIUS_GROWTH = 1.2
# Positions in a sorted array are quantized to one byte, and windows are rounded outward to cell boundaries.
_CELLS = 256
_PILOT_VECTORS = 64
_QUERIES_PER_STEP = 512


def collision_threshold(projections: int, miss_chance: float) -> int:
    """Return the highest collision threshold that meets ``miss_chance`` within the radius (a binomial quantile)."""
    p, cdf = _COLLISION_PROBABILITY, 0.0
    for hits in range(projections + 1):
        cdf += math.comb(projections, hits) * p**hits * (1 - p) ** (projections - hits)
        if cdf > miss_chance:
            return hits
    return projections


def _directions(dim: int, projections: int, seed: int) -> np.ndarray:
    """Generate block-orthogonal random directions, whose collision counts have lower variance than i.i.d. ones."""
    rng = make_rng(seed, dim)
    block_size = min(dim, projections)
    bases = [
        np.linalg.qr(rng.standard_normal((dim, block_size)))[0].T
        for _ in range(get_num_partitions(projections, block_size))
    ]
    return np.concatenate(bases)[:projections] * math.sqrt(dim)


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class CollisionIndex:
    """LSH index over one shard's vectors.

    An extra coordinate maps them onto the unit sphere, where a larger inner product means a smaller distance.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        miss_chance: float,
        seed: int,
    ):
        self._ids, self._vectors = ids, vectors
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        self._points = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )
        self._directions = _directions(self._points.shape[1], projections, seed)
        self._threshold = collision_threshold(projections, miss_chance)
        self.verified = 0

        projected = self._directions @ self._points.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._cells = np.empty(projected.shape, np.uint8)
        np.put_along_axis(
            self._cells, order, self._cell_of(np.arange(len(ids))), axis=1
        )

    def _cell_of(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.clip(positions, 0, len(self._ids) - 1) * _CELLS // len(self._ids)
        ).astype(np.uint8)

    def _windows(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first cell and number of additional cells, per projection and query."""
        centres = self._directions @ points.T
        half_widths = _WINDOW_DEVIATIONS * radii
        low = np.stack(
            [
                np.searchsorted(row, centre - half_widths)
                for row, centre in zip(self._sorted, centres)
            ]
        )
        high = np.stack(
            [
                np.searchsorted(row, centre + half_widths)
                for row, centre in zip(self._sorted, centres)
            ]
        )
        first_cells = self._cell_of(low)
        return first_cells, self._cell_of(np.maximum(high - 1, low)) - first_cells

    def _frequent(self, first_cells: np.ndarray, extra_cells: np.ndarray) -> np.ndarray:
        """Return the rows that meet the collision threshold for one query.

        Cells below a window wrap around in uint8 arithmetic, so one comparison checks both bounds.
        """
        in_window = (self._cells - first_cells[:, None]) <= extra_cells[:, None]
        return np.flatnonzero(
            in_window.view(np.uint8).sum(axis=0, dtype=np.uint8) >= self._threshold
        )

    def _best(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike a matrix product, a row-wise sum gives equal vectors exactly equal scores.
        scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return rows[top_k], scores[top_k]

    def search(
        self, queries: np.ndarray, excluded_ids: list[int | None], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top-k ids and scores for each query, skipping that query's entry in ``excluded_ids``."""
        points = np.pad(_l2_normalize_rows(queries), ((0, 0), (0, 1)))
        min_pilot_distances = np.sqrt(
            np.maximum(
                2 - 2 * (points @ self._points[:_PILOT_VECTORS].T).max(axis=1), 0
            )
        )
        radii = np.maximum(0.8 * min_pilot_distances, 1 / 16)
        seen = np.zeros((len(queries), len(self._ids)), bool)
        results = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        pending = list(range(len(queries)))
        while pending:
            first_cells, extra_cells = self._windows(points[pending], radii[pending])
            active, pending = pending, []
            for column, query in enumerate(active):
                candidates = self._frequent(
                    first_cells[:, column], extra_cells[:, column]
                )
                unseen = candidates[
                    ~seen[query, candidates]
                    & (self._ids[candidates] != excluded_ids[query])
                ]
                seen[query, unseen] = True
                self.verified += len(unseen)
                top_k, _ = results[query] = self._best(
                    np.concatenate([results[query][0], unseen]), queries[query], k
                )
                kth_distance = (
                    np.linalg.norm(self._points[top_k[-1]] - points[query])
                    if len(top_k) == k
                    else np.inf
                )
                if kth_distance > radii[query] and len(candidates) < len(self._ids):
                    radii[query] = min(kth_distance, radii[query] * _RADIUS_GROWTH)
                    pending.append(query)
        return [(self._ids[rows], scores) for rows, scores in results]


def _get_valid_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Drop invalid rows and deduplicate by id. Return each ``vector`` with its ``width``, and the row count."""
    vector = col("vector")
    is_valid = forall(vector, lambda x: is_finite(x).eqNullSafe(True)) & exists(
        vector, lambda x: x != 0
    )
    vectors = df.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    deduplicated = (
        vectors.filter(isnotnull("vec_id") & is_valid)
        .groupBy("vec_id")
        .agg(F.max(vector).alias("vector"))
    )
    materialized, [count] = materialize_measured(
        deduplicated.withColumn("width", size(vector)), "vectors", F.count("*")
    )
    return materialized, count


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    projections: int = 128,
    miss_chance: float = 0.1,
    shard_rows: int = 16_384,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each query's approximate top-k items: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both DataFrames have ``vec_id`` and ``embedding``. Every item is indexed. ``miss_chance`` bounds the probability
    of missing the k-th true neighbour; nearer ones are missed far less often. A task holds about ``shard_rows``
    vectors from each side. If there are fewer than k items, all are returned. Ties are broken by the smaller id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. For duplicate ids, the greatest vector is kept. Only vectors of the same dimension are compared.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if not 0 < projections < 256 or k < 1:
        raise ValueError("k must be positive, and projections from 1 to 255")
    (queries, query_count), (items, item_count) = _get_valid_vectors(
        queries
    ), _get_valid_vectors(items)
    num_shards = get_num_partitions(item_count, shard_rows)
    blocks_for_parallelism = min(
        get_default_parallelism(items.sparkSession) // num_shards,
        get_num_partitions(query_count, _QUERIES_PER_STEP),
    )
    num_blocks = max(
        get_num_partitions(query_count, shard_rows), blocks_for_parallelism
    )
    num_tasks = get_num_tasks(items.sparkSession, num_shards * num_blocks)
    result_schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (query_block.num_rows and shard.num_rows):
            return result_schema.empty_table()
        shard, dim = shard.sort_by("lot"), shard["width"][0].as_py()
        vectors = to_matrix(shard["vector"], dim)
        results = []
        index = CollisionIndex(
            shard["vec_id"].to_numpy(), vectors, projections, miss_chance, seed
        )
        for batch in query_block.to_batches(_QUERIES_PER_STEP):
            excluded_ids = (
                batch["vec_id"].to_pylist()
                if exclude_own_id
                else [None] * batch.num_rows
            )
            results += index.search(to_matrix(batch["vector"], dim), excluded_ids, k)
        ids, scores = zip(*results)
        query_ids = np.repeat(
            query_block["vec_id"].to_numpy(),
            [len(neighbour_ids) for neighbour_ids in ids],
        )
        return pa.table(
            [query_ids, np.concatenate(ids), np.concatenate(scores)], result_schema
        )

    def group_by_tile(
        df: DataFrame,
        num_buckets: int,
        stride: int,
        num_replicas: int,
        replica_stride: int,
    ):
        first_tile = pmod("lot", lit(num_buckets)) * stride
        tiles = sequence(
            first_tile,
            first_tile + (num_replicas - 1) * replica_stride,
            lit(replica_stride),
        )
        replicated = df.withColumn(
            "lot", random_bits(seed, "neighbour tiles", "vec_id")
        ).withColumn("tile", explode(tiles))
        replicated = replicated.withColumn(
            "task", (col("tile") % num_tasks).cast("int")
        )
        return replicated.repartitionById(num_tasks, "task").groupBy(
            "task", "tile", "width"
        )

    cogrouped = group_by_tile(queries, num_blocks, num_shards, num_shards, 1).cogroup(
        group_by_tile(items, num_shards, 1, num_blocks, num_shards)
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    return top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")
