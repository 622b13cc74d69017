"""Generate ranked recommendations from requests and summarize the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bitwise_not,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from seqrec.functions.arrays import jagged_to_dense, positions, tail
from seqrec.functions.columns import ColumnLike, alias_columns, trunc_div, struct_of
from seqrec.operators.embeddings import Encoder, mean_encoder
from seqrec.operators.groups import top_n_per_group, lookup_join, combine_summaries
from seqrec.operators.retrieval import top_k
from seqrec.operators.samples import HISTORY_LENGTH, OUTPUT_SLOTS
from seqrec.operators.sequences import SequenceLayout, collect_lists
from seqrec.operators.vector_table import VectorTable

DEFAULT_TOP_K = 10
LINE_ORDER = ("path", "line_no")
_SUMMARY_SAMPLES = 3


def resolve_request_history(requests: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Add ``history``, ``timestamps``, ``source`` and ``status`` columns to parsed requests.

    A sequence in the request takes precedence, even if empty, and gets the timestamps 0, 1, 2 and so on.
    Otherwise the user's ``history`` and ``timestamps`` are looked up in ``stored``. The status is ``ok``,
    ``malformed``, ``no_input`` or ``unknown_user``.
    """

    def build_history(
        source: str, history: ColumnLike, timestamps: ColumnLike
    ) -> Column:
        return struct_of(source=lit(source), history=history, timestamps=timestamps)

    synthetic_timestamps = positions(size("sequence")).cast("array<bigint>")
    resolved = when(
        isnotnull("sequence"),
        build_history("request", "sequence", synthetic_timestamps),
    )
    if stored is not None:
        history_lookup = stored.select(
            "user_id", build_history("stored", "history", "timestamps").alias("_stored")
        )
        requests, resolved = lookup_join(
            requests, history_lookup, "user_id"
        ), resolved.otherwise(col("_stored"))
    status = (
        when(~col("well_formed"), "malformed")
        .when(resolved.isNotNull(), "ok")
        .when(isnull("user_id"), "no_input")
        .otherwise("unknown_user")
    )
    fields = {name: resolved[name] for name in ("source", "history", "timestamps")}
    return requests.withColumns({**fields, "status": status}).drop("_stored")


def encoder_inputs(
    requests: DataFrame, keys: Sequence[str], length: int = HISTORY_LENGTH
) -> DataFrame:
    """Pad each resolved request's latest ids and timestamps to a fixed length that includes the output slots."""

    def truncate_and_pad(name: str) -> Column:
        return jagged_to_dense(tail(name, length), length + OUTPUT_SLOTS)

    columns = {
        "length": array_size(tail("history", length)),
        "past_ids": truncate_and_pad("history"),
        "past_timestamps": truncate_and_pad("timestamps"),
    }
    return requests.select(
        *keys, "user_id", "status", "source", *alias_columns(columns)
    )


def recommend_batch(
    requests: DataFrame,
    keys: Sequence[str],
    corpus: VectorTable,
    encoder: Encoder | None = None,
    history_length: int = HISTORY_LENGTH,
    exclude_whole_history: bool = False,
    scorer: str = "unit_item",
) -> DataFrame:
    """Return the ``top_k`` recommended ``item_ids`` for each resolved request, or null if its status is not ``ok``.

    The latest ``history_length`` items and their ``timestamps`` are passed to the encoder. Those items are
    always excluded from the recommendations.
    """
    passthrough_cols = list(dict.fromkeys([*keys, "user_id", "status"]))
    recent_history = tail("history", history_length)
    inputs = requests.select(
        *passthrough_cols,
        coalesce("top_k", lit(DEFAULT_TOP_K)).alias("top_k"),
        recent_history.alias("history"),
        tail("timestamps", history_length).alias("timestamps"),
        (col("history") if exclude_whole_history else recent_history).alias("exclude"),
    )
    queries = (encoder or mean_encoder(corpus))(inputs, keys).drop(
        "history", "timestamps"
    )
    matches = top_k(queries, corpus, "top_k", scorer)
    return matches.select(
        *passthrough_cols,
        when(col("status") == "ok", col("item_ids")).alias("item_ids"),
    )


def recommendation_summary(
    results: DataFrame, key: str, order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Summarize results by ``key``: line and item counts, mean list length to one decimal, and the first few lines."""
    item_count = coalesce(F.sum(array_size("item_ids")), lit(0))
    totals = results.groupBy(key).agg(
        count("*").alias("total_users"), item_count.alias("total_items")
    )
    first_lines = top_n_per_group(
        results.select(key, *order_by, "line"), [key], order_by, _SUMMARY_SAMPLES
    )
    samples = collect_lists(
        first_lines, [key], SequenceLayout(["rank"], {"sample_results": "line"})
    )
    # Round half to even at one decimal place, using integer arithmetic to detect ties exactly.
    user_count = col("total_users")
    scaled_total = col("total_items") * 10
    quotient = trunc_div(scaled_total, user_count)
    twice_remainder = scaled_total % user_count * 2
    mean = (
        (quotient + (twice_remainder + quotient % 2 > user_count).cast("bigint")) / 10
    ).alias("avg_recommendations")
    return combine_summaries([totals, samples], [key]).select(
        key, "total_users", "total_items", mean, "sample_results"
    )


def latest_finished_run(runs: DataFrame) -> DataFrame:
    """Return each experiment's latest finished run, breaking ties by lowest run id.

    If an experiment has no finished run, ``error`` is set to ``no_finished_run``.
    """
    sort_key = struct(bitwise_not("start_time").alias("age"), "run_id", "start_time")
    latest = runs.groupBy("experiment").agg(
        F.min(when(col("status") == "FINISHED", sort_key)).alias("run")
    )
    return latest.select(
        "experiment",
        "run.run_id",
        "run.start_time",
        when(isnull("run"), "no_finished_run").alias("error"),
    )
