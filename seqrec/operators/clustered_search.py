"""Maximum inner product search over a subset of item clusters, either approximate or exact with pruning.

Centroids are fitted on all items with MLlib's k-means. An index whose measured size fits the broadcast limit is
searched without a shuffle. A larger one stays distributed, and queries are shuffled to their clusters' tiles.
Both strategies run the same kernel on the same clusters, so they return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    count,
    explode,
    get,
    isnotnull,
    lit,
)

from seqrec.functions.batches import (
    Ragged,
    from_ragged,
    slice_batches,
    to_matrix,
    to_ragged,
    with_columns,
)
from seqrec.functions.randomness import DEFAULT_SEED, random_bits
from seqrec.operators.retrieval import (
    MATCHES,
    TileGrid,
    best_in_tiles,
    top_k_kernel,
    merge_partial_matches,
    query_keys,
    top_k,
    with_search_columns,
)
from seqrec.operators.scorers import dot_product
from seqrec.operators.vector_table import VectorBlock, VectorTable, extended_schema
from seqrec.runtime import (
    BROADCAST_BYTES,
    TILE_ROWS,
    create_local_df,
    materialize,
    repartition_if_small,
)

# A router maps a batch of queries to a boolean matrix marking the clusters each query probes.
ClusterRouter = Callable[[pa.RecordBatch], np.ndarray]

_ROUTING_CELLS = 1 << 22
# Prevents rounding errors from pruning a cluster whose upper bound equals the score threshold.
_BOUND_SLACK = 1e-9


def _cluster_ranks(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Rank the clusters for each query by descending inner product with their centroids."""
    return np.argsort(
        np.argsort(-(queries @ centroids.T), axis=1, kind="stable"), axis=1
    )


def _top_clusters_router(
    centroids: np.ndarray, sizes: np.ndarray, probes: int
) -> ClusterRouter:
    """Build a router that selects the top ``probes`` clusters, plus more if needed to return k results."""

    def route(batch: pa.RecordBatch) -> np.ndarray:
        order = np.argsort(
            -(to_matrix(batch["vector"], centroids.shape[1]) @ centroids.T),
            axis=1,
            kind="stable",
        )
        min_candidates = batch["_k"].to_numpy() + to_ragged(batch["exclude"]).lengths
        needs_more = (
            np.cumsum(sizes[order], axis=1) - sizes[order] < min_candidates[:, None]
        )
        probe_mask = np.empty(order.shape, bool)
        np.put_along_axis(
            probe_mask, order, (np.arange(len(centroids)) < probes) | needs_more, axis=1
        )
        return probe_mask

    return route


def _search_clusters(
    batch: pa.RecordBatch, probe_mask: np.ndarray, clusters: list[VectorBlock]
) -> dict[str, pa.Array]:
    """Search each cluster with the queries that probe it, then merge the partial top-k results per query."""
    kernel = top_k_kernel(["_k"], dot_product)
    partial_results = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
    for cluster in np.flatnonzero(probe_mask.any(axis=0)):
        rows = np.flatnonzero(probe_mask[:, cluster])
        matches = kernel(batch.take(rows), clusters[cluster])
        ids = to_ragged(matches["item_ids"])
        partial_results.append(
            (rows[ids.owners], ids.values, to_ragged(matches["scores"]).values)
        )
    query_indices, ids, scores = map(np.concatenate, zip(*partial_results))
    ranked = Ragged(
        np.lexsort((ids, -scores, query_indices)),
        np.bincount(query_indices, minlength=len(batch)),
    )
    k = batch["_k"].to_numpy()
    top_indices = ranked.values[ranked.places < k[ranked.owners]]
    lengths = np.minimum(ranked.lengths, k)
    return {
        "item_ids": from_ragged(ids[top_indices], lengths),
        "scores": from_ragged(scores[top_indices], lengths),
    }


class ClusterIndex:
    """A reusable search index over a non-empty corpus, materialized with each item's ``_cluster``.

    The number of clusters defaults to the square root of the item count. ``max_iter`` limits the k-means iterations
    and only affects how many clusters a search must probe. Raises ``ValueError`` if the centroids exceed the
    broadcast limit.
    """

    def __init__(
        self,
        corpus: VectorTable,
        num_clusters: int | None = None,
        max_iter: int = 10,
        seed: int = DEFAULT_SEED,
    ):
        self.corpus = corpus
        num_clusters = max(num_clusters or math.isqrt(corpus.size), 2)
        if num_clusters * corpus.width * 8 > max(
            BROADCAST_BYTES.of(corpus.spark), BROADCAST_BYTES.default
        ):
            raise ValueError(f"{num_clusters} centres exceed {BROADCAST_BYTES.key}")
        points = corpus.rows.withColumn("features", array_to_vector("vector"))
        model = KMeans(
            k=num_clusters,
            maxIter=max_iter,
            initMode="random",
            seed=seed,
            predictionCol="_cluster",
        ).fit(points)
        self.centres = np.array(model.clusterCenters())
        self.items = materialize(
            model.transform(points).drop("features"), "clustered_items"
        )
        self.sizes = self._per_cluster(self.items, count("*"))

    def _per_cluster(self, rows: DataFrame, agg_expr: Column) -> np.ndarray:
        values_by_cluster = dict(rows.groupBy("_cluster").agg(agg_expr).collect())
        return np.array(
            [values_by_cluster.get(cluster, 0) for cluster in range(len(self.centres))]
        )

    def probes_for_recall(self, sample: DataFrame, k: int, recall: float) -> int:
        """Return the number of clusters to probe to reach ``recall`` on a small sample of queries."""
        vectors = to_matrix(
            sample.select("vector").toArrow()["vector"], self.corpus.width
        )
        queries = create_local_df(
            self.corpus.spark,
            enumerate(vectors.tolist()),
            "query int, vector array<double>",
        )
        matches = top_k(queries, self.corpus, k).select(
            "query", explode("item_ids").alias("item_id")
        )
        clusters = (
            matches.join(self.items, "item_id").select("query", "_cluster").toArrow()
        )
        ranks = _cluster_ranks(vectors, self.centres)[
            clusters["query"].to_numpy(), clusters["_cluster"].to_numpy()
        ]
        return int(np.quantile(ranks, recall, method="higher")) + 1 if len(ranks) else 1

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Approximate :func:`seqrec.operators.retrieval.top_k` by searching each query's top ``probes`` clusters."""
        return self._searched(
            with_search_columns(queries, k),
            _top_clusters_router(self.centres, self.sizes, probes),
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the same rows as :func:`seqrec.operators.retrieval.top_k`, pruning clusters that can't contribute.

        Each query searches its top-ranked cluster first. Scores in any other cluster are bounded above by the
        centroid's score plus the query norm times the cluster radius, so the second pass only searches clusters
        whose bound reaches the current k-th best score.
        """
        keys = query_keys(queries)
        queries = materialize(with_search_columns(queries, k), "queries")
        first_pass = materialize(
            self._searched(queries, _top_clusters_router(self.centres, self.sizes, 1)),
            "first_matches",
        )
        thresholds = first_pass.select(
            *keys, coalesce(get("scores", k - 1), lit(-math.inf)).alias("_to_beat")
        )
        second_pass = self._searched(
            queries.join(thresholds, keys), self.within_reach()
        )
        return merge_partial_matches(
            first_pass.union(second_pass).withColumn("_k", lit(k)), keys
        )

    def within_reach(self) -> ClusterRouter:
        """Build a router that selects clusters skipped in the first pass whose upper bound reaches ``_to_beat``."""
        centroids = self.centres
        first_pass_router = _top_clusters_router(self.centres, self.sizes, 1)

        def distance(vectors: pa.Array, cluster: pa.Array) -> pa.Array:
            return pa.array(
                np.linalg.norm(
                    to_matrix(vectors, centroids.shape[1])
                    - centroids[cluster.to_numpy()],
                    axis=1,
                )
            )

        radii = self._per_cluster(
            self.items, F.max(arrow_udf(distance, "double")("vector", "_cluster"))
        )
        padded_radii = radii + _BOUND_SLACK * (
            radii + np.linalg.norm(centroids, axis=1)
        )

        def route(batch: pa.RecordBatch) -> np.ndarray:
            vectors = to_matrix(batch["vector"], centroids.shape[1])
            upper_bounds = (
                vectors @ centroids.T
                + np.linalg.norm(vectors, axis=1, keepdims=True) * padded_radii
            )
            return (
                upper_bounds >= batch["_to_beat"].to_numpy()[:, None]
            ) & ~first_pass_router(batch)

        return route

    def _searched(self, queries: DataFrame, router: ClusterRouter) -> DataFrame:
        keys = query_keys(queries)
        batch_size = _ROUTING_CELLS // len(self.centres)
        search = (
            self._search_broadcast if self.corpus.is_broadcast else self._search_tiles
        )
        return search(repartition_if_small(queries, *keys), router, batch_size)

    def _search_broadcast(
        self, queries: DataFrame, router: ClusterRouter, batch_size: int
    ) -> DataFrame:
        keys = query_keys(queries)
        ends = np.cumsum(self.sizes)[:-1]
        items = self.items.toArrow().sort_by(
            [("_cluster", "ascending"), ("item_id", "ascending")]
        )
        arrays = items["item_id"].to_numpy(), to_matrix(
            items["vector"], self.corpus.width
        )
        broadcast_arrays = self.corpus.spark.sparkContext.broadcast(arrays)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            clusters = [
                VectorBlock(*block)
                for block in zip(
                    *(np.split(values, ends) for values in broadcast_arrays.value)
                )
            ]
            for batch in slice_batches(batches, batch_size):
                yield with_columns(
                    batch.select(keys), _search_clusters(batch, router(batch), clusters)
                )

        return queries.mapInArrow(
            search_partition, extended_schema(queries, keys, MATCHES)
        )

    def _search_tiles(
        self, queries: DataFrame, router: ClusterRouter, batch_size: int
    ) -> DataFrame:
        """Search the distributed index, splitting clusters with many items or queries into multiple tiles."""

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, batch_size):
                probe_mask = router(batch)
                clusters = from_ragged(
                    probe_mask.nonzero()[1].astype(np.int32), probe_mask.sum(axis=1)
                )
                yield with_columns(batch, {"_cluster": clusters})

        routed = queries.mapInArrow(
            assign_clusters,
            extended_schema(queries, queries.columns, "_cluster array<int>"),
        )
        routed = materialize(routed, "routed").withColumn(
            "_cluster", explode("_cluster")
        )
        grids = broadcast(self._visited_grids(routed))
        grid = TileGrid("_shards", "_groups", "_first_tile")
        grid_queries = routed.join(grids, "_cluster")
        grid_items = self.items.join(grids, "_cluster")
        return best_in_tiles(
            grid.deal_queries(grid_queries),
            grid.deal_items(grid_items),
            self.corpus.width,
            dot_product,
        )

    def _visited_grids(self, routed: DataFrame) -> DataFrame:
        """Compute the tile grid of each probed cluster from its item and query counts."""
        spark = self.corpus.spark
        query_counts = self._per_cluster(routed, count("*"))
        shards, groups = (
            np.maximum(-(-counts // TILE_ROWS.of(spark)), 1)
            for counts in (self.sizes, query_counts)
        )
        grids = np.column_stack(
            [
                np.arange(len(shards)),
                shards,
                groups,
                np.cumsum(shards * groups) - shards * groups,
            ]
        )
        return create_local_df(
            spark,
            grids[query_counts > 0].tolist(),
            "_cluster int, _shards int, _groups int, _first_tile int",
        )


def clustered_top_k(
    queries: DataFrame,
    corpus: VectorTable,
    k: int,
    recall: float = 0.96,
    calibration_size: int = 512,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate :func:`seqrec.operators.retrieval.top_k` at roughly the given ``recall``, with exact scores.

    The number of clusters to probe depends on the data, so it is calibrated against exact results for a seeded
    sample of ``calibration_size`` queries.
    """
    if not corpus.size:
        return top_k(queries, corpus, k)
    index = ClusterIndex(corpus, seed=seed)
    random_order = random_bits(seed, "calibration", *query_keys(queries))
    sample = (
        queries.filter(isnotnull("vector"))
        .orderBy(random_order)
        .limit(calibration_size)
    )
    return index.search(queries, k, index.probes_for_recall(sample, k, recall))


def pruned_top_k(
    queries: DataFrame, corpus: VectorTable, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the exact top k, using one cluster per item tile so queries can skip tiles. A single tile needs no index."""
    num_tiles = math.ceil(corpus.size / TILE_ROWS.of(corpus.spark))
    return (
        ClusterIndex(corpus, num_tiles, seed=seed).search_exactly(queries, k)
        if num_tiles > 1
        else top_k(queries, corpus, k)
    )
