"""Retrieval training losses, evaluated on precomputed user and item embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_prepend,
    avg,
    col,
    count,
    count_if,
    exp,
    isnull,
    lit,
    ln,
    transform,
    try_divide,
    when,
    zip_with,
)

from seqrec.functions.arrays import drop_head
from seqrec.functions.randomness import DEFAULT_SEED
from seqrec.functions.vectors import fixed_width_dot, l2_normalize, softplus
from seqrec.operators.embeddings import item_logits
from seqrec.operators.groups import lookup_join
from seqrec.operators.negatives import sample_negatives_uniform
from seqrec.operators.scorers import TEMPERATURE
from seqrec.operators.vector_table import VectorTable
from seqrec.runtime import with_columns_no_inline, materialize_measured

# Masks a sampled negative out of the softmax when it collides with the positive item.
MASKED_LOGIT = -5e4
TOP_RATING = 5


def _with_sampled_logits(
    examples: DataFrame, items: DataFrame, num_negatives: int, seed: int
) -> DataFrame:
    matched_df = lookup_join(
        examples, items.select(col("item_id").alias("target_id")), "target_id", "semi"
    )
    sampled_df = sample_negatives_uniform(
        matched_df, ["user_id"], "target_id", items, num_negatives, seed
    )
    candidates_df = sampled_df.withColumn(
        "_ids", array_prepend("negative_ids", col("target_id"))
    )
    scored_df = item_logits(
        candidates_df, ["user_id"], VectorTable(items), "_ids", "_logits"
    )
    return scored_df.withColumns(
        {
            "positive_logit": col("_logits")[0],
            "negative_logits": drop_head("_logits", 1),
        }
    )


def _with_mean_loss(losses: DataFrame, mean_expr: Column) -> DataFrame:
    materialized_df, (mean_loss,) = materialize_measured(losses, "losses", mean_expr)
    return materialized_df.withColumn("mean_loss", lit(mean_loss).cast("double"))


def sampled_softmax_loss(
    examples: DataFrame,
    items: DataFrame,
    num_negatives: int = 128,
    temperature: float = TEMPERATURE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each user's sampled softmax loss for ``target_id`` using cosine logits, plus the overall mean."""
    queries = examples.withColumn(
        "vector", transform(l2_normalize("vector"), lambda x: x / temperature)
    )
    scored_df = _with_sampled_logits(
        queries, items.withColumn("vector", l2_normalize("vector")), num_negatives, seed
    )
    masked_logits = zip_with(
        "negative_logits",
        "collisions",
        lambda logit, is_collision: when(is_collision, MASKED_LOGIT).otherwise(logit),
    )
    scored_df = with_columns_no_inline(
        scored_df, logits=array_prepend(masked_logits, col("positive_logit"))
    )
    scored_df = with_columns_no_inline(scored_df, top=array_max("logits"))
    sum_exp = aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - col("top"))
    )
    loss = (ln(sum_exp) + col("top") - col("positive_logit")).alias("loss")
    return _with_mean_loss(
        scored_df.select(
            "user_id", "target_id", "positive_logit", "negative_ids", loss
        ),
        avg("loss"),
    )


def bce_sampled_loss(
    examples: DataFrame,
    items: DataFrame,
    temperature: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each user's binary cross-entropy for ``target_id`` and one sampled negative.

    Logits are dot products. Rows whose negative collides with the target get zero weight in the mean.
    """
    pos_logit = col("positive_logit") / temperature
    neg_logit = col("negative_logits")[0] / temperature
    losses = _with_sampled_logits(examples, items, 1, seed).select(
        "user_id",
        "target_id",
        pos_logit.alias("positive_logit"),
        col("negative_ids")[0].alias("negative_id"),
        neg_logit.alias("negative_logit"),
        ((softplus(-pos_logit) + softplus(neg_logit)) / 2).alias("loss"),
        (~col("collisions")[0]).cast("double").alias("weight"),
    )
    return _with_mean_loss(
        losses, try_divide(F.sum(col("loss") * col("weight")), F.sum("weight"))
    )


def bce_rating_loss(
    ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    width: int,
    temperature: float = TEMPERATURE,
) -> DataFrame:
    """Compute the mean binary cross-entropy of cosine logits against normalized ratings.

    Returns a single row with the mean loss and the counts of scored and skipped rows.
    """
    user_vectors = users.select("user_id", l2_normalize("vector").alias("user"))
    item_vectors = items.filter(col("item_id") != 0).select(
        col("item_id").alias("movie_id"), l2_normalize("vector").alias("item")
    )
    pairs = lookup_join(
        lookup_join(ratings, user_vectors, "user_id"), item_vectors, "movie_id"
    )
    logits = with_columns_no_inline(
        pairs, logit=fixed_width_dot("user", "item", width) / temperature
    )
    losses = logits.select(
        (softplus("logit") - col("rating") / TOP_RATING * col("logit")).alias("loss")
    )
    return losses.agg(
        count("loss").alias("n"),
        count_if(isnull("loss")).alias("skipped"),
        avg("loss").alias("mean_loss"),
    )
