"""Exact top-k retrieval and target rank computation.

A query DataFrame has a ``vector`` column and an optional short ``exclude`` array of item ids. Its other
columns are query keys and are passed through to the result. Scores are computed as matrix products within
tasks, so no plan produces a row per query-item pair. Ties are broken by the lower item id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from seqrec.functions.arrays import head
from seqrec.functions.batches import (
    Ragged,
    from_ragged,
    to_matrix,
    to_ragged,
    with_columns,
)
from seqrec.functions.columns import ColumnLike, as_column
from seqrec.operators.groups import lookup_join
from seqrec.operators.scorers import Scorer, resolve_scorer
from seqrec.operators.sequences import SequenceLayout, collect_lists
from seqrec.operators.vector_table import (
    Kernel,
    VectorBlock,
    VectorTable,
    extended_schema,
    map_tiles,
)
from seqrec.runtime import TILE_ROWS, get_default_parallelism, materialize_measured

_SCORES_PER_STEP = 1 << 19
_MIN_QUERIES_PER_STEP = 32
_TIE_TOLERANCE = 1e-14
MATCHES = "item_ids array<bigint>, scores array<double>"


def query_keys(queries: DataFrame) -> list[str]:
    return [
        name
        for name in queries.columns
        if name not in ("vector", "exclude") and not name.startswith("_")
    ]


def with_search_columns(queries: DataFrame, k: ColumnLike) -> DataFrame:
    """Add a per-query ``_k`` column and default a missing or null ``exclude`` to an empty array."""
    empty_array = array().cast("array<bigint>")
    exclude = (
        coalesce("exclude", empty_array)
        if "exclude" in queries.columns
        else empty_array
    )
    return queries.withColumns({"exclude": exclude, "_k": as_column(k).cast("bigint")})


def _scored_steps(
    batch: pa.RecordBatch, block: VectorBlock, scorer: Scorer, limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score queries against the block in chunks, yielding row indices and scores. Excluded items score -inf."""
    active_rows = np.flatnonzero(limits)
    if not len(active_rows):
        return
    score_fn = scorer(block.vectors)
    queries = to_matrix(batch["vector"], block.vectors.shape[1])
    # Duplicate vectors must get identical scores, which blocked matrix multiplication doesn't guarantee.
    duplicates, originals = block.copies

    chunk_size = max(_SCORES_PER_STEP // len(block.ids), _MIN_QUERIES_PER_STEP)
    for start in range(0, len(active_rows), chunk_size):
        rows = active_rows[start : start + chunk_size]
        excluded = to_ragged(batch["exclude"].take(rows))
        scores = score_fn(queries[rows], int((limits[rows] + excluded.lengths).max()))
        scores[:, duplicates] = scores[:, originals]
        in_block, item_indices = block.locate(excluded.values)
        scores[excluded.owners[in_block], item_indices] = -np.inf
        yield rows, scores


def _top_k_indices(scores: np.ndarray, limits: np.ndarray) -> Ragged:
    """Return the column indices of each row's top-k finite scores, where ``limits`` holds k for each row.

    Indices are sorted by descending score, with ties broken by the lower index.
    """
    cutoffs = np.empty(len(scores))
    for k in np.unique(limits):
        cutoffs[limits == k] = np.partition(scores[limits == k], -k, axis=1)[:, -k]
    cutoffs = np.maximum(cutoffs, np.finfo(float).min)[:, None]
    meets_cutoff = scores >= cutoffs
    if np.count_nonzero(meets_cutoff) > scores.size // 16:
        # Many duplicates can tie at the cutoff, but only the first k in each row can be selected.
        ties = scores == cutoffs
        meets_cutoff &= ~ties | (
            np.cumsum(ties, axis=1, dtype=np.int32) <= limits[:, None]
        )
    rows, columns = np.divmod(np.flatnonzero(meets_cutoff), scores.shape[1])
    ranked = Ragged(
        columns[np.lexsort((-scores[rows, columns], rows))],
        np.bincount(rows, minlength=len(scores)),
    )
    return Ragged(
        ranked.values[ranked.places < limits[rows]], np.minimum(ranked.lengths, limits)
    )


def top_k_kernel(passthrough_cols: Sequence[str], scorer: Scorer) -> Kernel:
    def kernel(batch: pa.RecordBatch, block: VectorBlock) -> pa.RecordBatch:
        has_vector = batch["vector"].is_valid().to_numpy(zero_copy_only=False)
        limits = np.clip(batch["_k"].to_numpy(), 0, len(block.ids)) * has_vector
        lengths = np.zeros(batch.num_rows, np.int64)
        id_chunks = [block.ids[:0]]
        score_chunks = [np.zeros(0)]
        for rows, scores in _scored_steps(batch, block, scorer, limits):
            top_indices = _top_k_indices(scores, limits[rows])
            lengths[rows] = top_indices.lengths
            id_chunks.append(block.ids[top_indices.values])
            score_chunks.append(scores[top_indices.owners, top_indices.values])
        list_arrays = [
            from_ragged(np.concatenate(chunks), lengths)
            for chunks in (id_chunks, score_chunks)
        ]
        return with_columns(
            batch.select(passthrough_cols),
            dict(zip(["item_ids", "scores"], list_arrays)),
        )

    return kernel


class TileGrid(NamedTuple):
    """Partitions query-item scoring into ``groups * shards`` tiles.

    Each query is assigned to one group and scored once against each item shard. Fields may be columns,
    so different partitions of a corpus can use different grids.
    """

    shards: ColumnLike
    groups: ColumnLike
    first_tile: ColumnLike = 0

    def shard_of_item(self) -> Column:
        return pmod(xxhash64("item_id"), as_column(self.shards)).cast("int")

    def _tile(self, group: Column, shard: Column) -> Column:
        return (
            as_column(self.first_tile) + group * as_column(self.shards) + shard
        ).cast("int")

    def deal_queries(self, queries: DataFrame) -> DataFrame:
        group = pmod(xxhash64(*query_keys(queries)), as_column(self.groups))
        replicas = queries.withColumn(
            "_shard", explode(sequence(lit(0), as_column(self.shards) - 1))
        )
        return replicas.withColumn("_tile", self._tile(group, col("_shard")))

    def deal_items(self, items: DataFrame) -> DataFrame:
        replicas = items.withColumn(
            "_group", explode(sequence(lit(0), as_column(self.groups) - 1))
        )
        return replicas.select(
            self._tile(col("_group"), self.shard_of_item()).alias("_tile"),
            "item_id",
            "vector",
        )


def _materialize_with_grid(
    queries: DataFrame, corpus: VectorTable
) -> tuple[DataFrame, TileGrid]:
    queries, (query_count,) = materialize_measured(queries, "queries", count("*"))
    tile_rows = TILE_ROWS.of(corpus.spark)
    parallelism = get_default_parallelism(corpus.spark)
    num_shards = max(math.ceil(corpus.size / tile_rows), math.isqrt(parallelism))
    return queries, TileGrid(
        num_shards,
        max(math.ceil(query_count / tile_rows), math.ceil(parallelism / num_shards)),
    )


def _with_seen_exclusions(
    queries: DataFrame, seen: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    seen_by_key = seen.groupBy(*join_keys).agg(collect_set("item_id").alias("_seen"))
    joined = queries.join(seen_by_key, list(join_keys), "left")
    return joined.withColumn(
        "exclude", concat("exclude", coalesce("_seen", array()))
    ).drop("_seen")


def best_in_tiles(
    queries: DataFrame, items: DataFrame, width: int, scorer: Scorer
) -> DataFrame:
    """Run top-k search on queries and items tiled by a :class:`TileGrid`, then merge each query's partial results."""
    passthrough_cols = [*query_keys(queries), "_k"]
    schema = extended_schema(queries, passthrough_cols, MATCHES)
    return merge_partial_matches(
        map_tiles(
            queries, items, width, top_k_kernel(passthrough_cols, scorer), schema
        ),
        passthrough_cols[:-1],
    )


def merge_partial_matches(partial_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each query's partial results and keep the top ``_k``. The partial results must not share items."""
    matches = zip_with(
        "scores",
        "item_ids",
        lambda score, item: struct((-score).alias("loss"), item.alias("id")),
    )
    merged = partial_df.groupBy(*keys, "_k").agg(
        sort_array(flatten(collect_list(matches))).alias("matches")
    )
    best = head("matches", least("_k", size("matches")))
    return merged.select(
        *keys,
        best["id"].alias("item_ids"),
        transform(best, lambda m: -m["loss"]).alias("scores"),
    )


def top_k(
    queries: DataFrame,
    corpus: VectorTable,
    k: ColumnLike,
    scorer: str | Scorer = "dot",
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top-k ``item_ids`` and ``scores`` by descending score, or empty arrays for a null vector.

    ``seen`` holds any number of items to exclude per query, as rows of query keys and an ``item_id``.
    They are collected per query and item shard, so array sizes are bounded by the number of items in one task.
    """
    scorer = resolve_scorer(scorer)
    keys = query_keys(queries)
    queries = with_search_columns(queries, k)
    if seen is not None:
        seen = lookup_join(seen, corpus.rows.select("item_id"), "item_id", "semi")
    if corpus.is_broadcast:
        queries = (
            queries if seen is None else _with_seen_exclusions(queries, seen, keys)
        )
        return corpus.map_with_all(
            queries,
            keys,
            top_k_kernel(keys, scorer),
            extended_schema(queries, keys, MATCHES),
        )

    queries, grid = _materialize_with_grid(queries, corpus)
    queries = grid.deal_queries(queries)
    if seen is not None:
        queries = _with_seen_exclusions(
            queries, seen.withColumn("_shard", grid.shard_of_item()), [*keys, "_shard"]
        )
    return best_in_tiles(queries, grid.deal_items(corpus.rows), corpus.width, scorer)


def ranked_matches(results: DataFrame, item_col: str = "item_id") -> DataFrame:
    """Explode :func:`top_k` results into one row per match, with its 1-based ``rank`` and its ``score``."""
    keys = [name for name in results.columns if name not in ("item_ids", "scores")]
    matches = results.select(
        *keys, posexplode(arrays_zip("item_ids", "scores")).alias("place", "match")
    )
    return matches.select(
        *keys,
        (col("place") + 1).alias("rank"),
        col("match.item_ids").alias(item_col),
        col("match.scores").alias("score"),
    )


def _rank_count_kernel(passthrough_cols: Sequence[str], scorer: Scorer) -> Kernel:
    def kernel(batch: pa.RecordBatch, block: VectorBlock) -> pa.RecordBatch:
        width = block.vectors.shape[1]
        queries = to_matrix(batch["vector"], width)
        targets = to_matrix(batch["_target"], width)
        target_ids = batch["target_id"].fill_null(0).to_numpy()
        is_miss = batch["_target"].is_null().to_numpy(zero_copy_only=False)
        num_ahead = np.zeros(batch.num_rows, np.int64)
        for rows, scores in _scored_steps(
            batch, block, scorer, ~is_miss * len(block.ids)
        ):
            target_scores = scorer(targets[rows])(queries[rows], len(rows)).diagonal()[
                :, None
            ]
            tolerance = _TIE_TOLERANCE * (
                np.abs(target_scores)
                + np.linalg.norm(queries[rows], axis=1, keepdims=True)
            )
            has_lower_id = block.ids < target_ids[rows, None]
            is_ahead = np.where(
                has_lower_id,
                scores >= target_scores - tolerance,
                scores > target_scores + tolerance,
            )
            num_ahead[rows] = np.count_nonzero(
                is_ahead & (block.ids != target_ids[rows, None]), axis=1
            )
        return with_columns(
            batch.select(passthrough_cols),
            {"_ahead": pa.array(num_ahead, mask=is_miss)},
        )

    return kernel


def count_target_ranks(
    queries: DataFrame, corpus: VectorTable, scorer: str | Scorer = "dot"
) -> DataFrame:
    """Compute the ``rank`` of each query's ``target_id``, or null if the target is excluded or not in the corpus.

    Counting the items that outrank the target avoids building or sorting a list, regardless of the target's rank.
    """
    keys = query_keys(queries)
    queries = lookup_join(
        with_search_columns(queries, 0).drop("_k"),
        corpus.rows.toDF("target_id", "_target"),
        "target_id",
    )
    can_rank = isnotnull("vector") & ~array_contains("exclude", col("target_id"))
    queries = queries.withColumn("_target", when(can_rank, col("_target")))
    kernel = _rank_count_kernel(keys, resolve_scorer(scorer))
    schema = extended_schema(queries, keys, "_ahead bigint")
    if corpus.is_broadcast:
        counts = corpus.map_with_all(queries, keys, kernel, schema)
    else:
        queries, grid = _materialize_with_grid(queries, corpus)
        tile_counts = map_tiles(
            grid.deal_queries(queries),
            grid.deal_items(corpus.rows),
            corpus.width,
            kernel,
            schema,
        )
        counts = tile_counts.groupBy(*keys).agg(F.sum("_ahead").alias("_ahead"))
    return counts.select(*keys, (col("_ahead") + 1).alias("rank"))


def exclude_seen(recommendations: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Filter padding and ``seen`` items out of ``item_ids``, count them in ``removed`` and keep the first k remaining.

    The join key is ``(user_id, item_id)``, so a user's history is never collected into an array.
    """
    keys = [name for name in recommendations.columns if name != "item_ids"]
    entries = recommendations.select(
        *keys, posexplode_outer("item_ids").alias("place", "item_id")
    )
    seen_pairs = (
        seen.select("user_id", "item_id").distinct().withColumn("is_seen", lit(True))
    )
    flagged = lookup_join(entries, seen_pairs, ["user_id", "item_id"]).withColumn(
        "kept", when(isnull("is_seen") & (col("item_id") > 0), col("item_id"))
    )
    removed_count = (count("item_id") - count("kept")).cast("int")
    remaining = collect_lists(
        flagged,
        keys,
        SequenceLayout(["place"], {"item_ids": "kept"}),
        removed=removed_count,
    )
    return remaining.withColumn("item_ids", head(array_compact("item_ids"), k))


def targets_missing_from_corpus(targets: DataFrame, corpus_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``target_id`` matches no ``item_id`` in the corpus and so can never be retrieved."""
    known_ids = corpus_ids.select(col("item_id").alias("target_id"))
    return lookup_join(targets, known_ids, "target_id", "anti").select(*targets.columns)
