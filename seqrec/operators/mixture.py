"""Retrieval and diagnostics for a gated mixture of group-wise dot products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, inline, ln, struct

from seqrec.functions.batches import from_matrix, to_matrix, to_ragged, with_columns
from seqrec.operators.groups import lookup_join
from seqrec.operators.retrieval import query_keys, top_k
from seqrec.operators.scorers import MixtureScorer
from seqrec.operators.vector_table import VectorBlock, VectorTable, extended_schema

# Avoids log(0) when computing gate entropies.
_ENTROPY_EPSILON = 1e-6


def topk_mixture(
    queries: DataFrame, corpus: VectorTable, k: int, scorer: MixtureScorer
) -> DataFrame:
    """Return one row per query and top-k match, with its ``rank``, ``item_id``, ``score`` and component ``logits``."""
    keys, width = query_keys(queries), corpus.width

    def explode_with_logits(
        batch: pa.RecordBatch, block: VectorBlock
    ) -> pa.RecordBatch:
        matches = to_ragged(batch["item_ids"])
        exploded_batch = batch.select([*keys, "query"]).take(matches.owners)
        logits = scorer.group_dot_products(
            to_matrix(exploded_batch["query"], width), block.gather(matches.values)
        )
        columns = {
            "rank": (matches.places + 1).astype(np.int32),
            "item_id": matches.values,
            "score": to_ragged(batch["scores"]).values,
            "logits": from_matrix(logits),
        }
        return with_columns(exploded_batch.select(keys), columns)

    top_k_df = top_k(queries.withColumn("query", col("vector")), corpus, k, scorer)
    schema = extended_schema(
        queries, keys, "rank int, item_id bigint, score double, logits array<double>"
    )
    return corpus.map_with_named(
        top_k_df, keys, "item_ids", explode_with_logits, schema
    )


def expert_utilization(
    pairs: DataFrame, users: DataFrame, corpus: VectorTable, scorer: MixtureScorer
) -> DataFrame:
    """Compute each component's mean gate weight over the (``user_id``, ``item_id``) pairs that have both vectors.

    ``balance_loss`` is low when each pair activates few components but overall usage is balanced.
    """
    width = scorer.query_weights.shape[1]

    def aggregate_gates(batch: pa.RecordBatch, block: VectorBlock) -> pa.RecordBatch:
        matched, indices = block.locate(batch["item_id"].to_numpy())
        gates = scorer.gates(
            to_matrix(batch["vector"], width)[matched],
            block.vectors[indices].reshape(-1, width),
        )
        return pa.record_batch(
            {
                "component": np.arange(scorer.components, dtype=np.int32),
                "pairs": np.full(scorer.components, len(gates)),
                "gate": gates.sum(axis=0),
                "entropy": -(gates * np.log(gates + _ENTROPY_EPSILON)).sum(axis=0),
            }
        )

    partials = corpus.map_with_named(
        lookup_join(pairs, users, "user_id", "inner"),
        ["user_id", "item_id"],
        array("item_id"),
        aggregate_gates,
        "component int, pairs bigint, gate double, entropy double",
    )
    means = [(F.sum(name) / F.sum("pairs")).alias(name) for name in ("gate", "entropy")]
    components = (
        partials.filter(col("pairs") > 0)
        .groupBy("component")
        .agg(F.sum("pairs").alias("pairs"), *means)
    )
    summary_df = components.agg(
        collect_list(
            struct("component", col("gate").alias("mean_gate"), "pairs")
        ).alias("components"),
        F.sum(-col("gate") * ln(col("gate") + _ENTROPY_EPSILON)).alias("usage_entropy"),
        F.sum("entropy").alias("pair_entropy"),
    )
    balance_loss = (col("pair_entropy") - col("usage_entropy")).alias("balance_loss")
    return summary_df.select(
        inline("components"), "usage_entropy", "pair_entropy", balance_loss
    )
