"""Streaming jobs that maintain user histories and feature records for serving."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    collect_list,
    count,
    first,
    flatten,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from seqrec.functions.arrays import head, tail
from seqrec.jobs.features import get_rejected_records_table
from seqrec.operators.groups import latest_per_group
from seqrec.operators.periods import (
    BLOCK_FIELDS,
    DEFAULT_LAYOUT,
    PeriodLayout,
    history_as_of,
)
from seqrec.operators.samples import HISTORY_LENGTH
from seqrec.operators.sequences import RATINGS, drop_null_rows, recent_sequences
from seqrec.runtime import run_concurrently, with_columns_no_inline
from seqrec.sources.keyed_table import KeyedTable
from seqrec.sources.records import RECORD_ORDER, RECORD_SCHEMA, validate_records
from seqrec.streaming.upserts import (
    AVAILABLE_NOW,
    StreamingTable,
    Trigger,
    start_foreach_batch,
    upsert_stream,
)

BLOCK_SCHEMA = f"user_id bigint, {BLOCK_FIELDS}"
_HISTORY_COLUMNS = ("history_ids", "history_ratings")
_CANDIDATE_COLUMNS = ("candidate_ids", "candidate_ratings")
_LATE_BLOCK_ERROR = (
    "A block came after a later one of its user; pass in_order=False to allow that"
)


def recent_ratings_stream(
    ratings: DataFrame,
    root: str,
    length: int = HISTORY_LENGTH,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingTable:
    """Maintain each user's most recent ratings and ``total`` rating count. Late ratings are ordered by event time.

    Each micro-batch is truncated to ``length`` entries per user before the shuffle, which per-key state wouldn't allow.
    """
    ordered_columns = sorted(
        RATINGS.lists, key=lambda name: RATINGS.order.index(RATINGS.lists[name])
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        totals = batch_df.groupBy("user_id").agg(count("*").alias("total"))
        return recent_sequences(batch_df, RATINGS, length).join(totals, "user_id")

    def merge_histories(parts: DataFrame) -> DataFrame:
        entries = sort_array(flatten(collect_list(arrays_zip(*ordered_columns)))).alias(
            "entries"
        )
        users = parts.groupBy("user_id").agg(entries, F.sum("total").alias("total"))
        return users.withColumns(
            {name: tail(f"entries.{name}", length) for name in RATINGS.lists}
        )

    return upsert_stream(
        drop_null_rows(ratings),
        root,
        ["user_id"],
        aggregate_batch,
        merge_histories,
        trigger,
    )


def feature_upsert_stream(
    records: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingTable:
    """Upsert each user's latest valid sequence record unchanged, and write rejected records to a separate table."""
    spark = records.sparkSession

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_per_group(df.select(*records.columns), ["user_id"], RECORD_ORDER)

    feature_table = KeyedTable(
        spark, f"{root}/table", RECORD_SCHEMA, ["user_id"], get_latest_records
    )
    rejected_table = get_rejected_records_table(spark, root)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_records(batch_df)
        run_concurrently(
            spark,
            lambda: feature_table.upsert(
                get_latest_records(validated.accepted), batch_id
            ),
            lambda: rejected_table.upsert(
                validated.rejected.dropDuplicates(["record_id"]), batch_id
            ),
        )

    return StreamingTable(
        start_foreach_batch(records, upsert_batch, root, trigger), feature_table
    )


def stream_history_state(
    blocks: DataFrame, layout: PeriodLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Emit the incoming blocks' candidates and, as separate rows, their users' ``histories`` for each micro-batch.

    Use the update output mode. Only history lists are kept in state, and the layout bounds their count and length.
    """
    history = struct(
        "block",
        *[head(name, layout.max_history).alias(name) for name in _HISTORY_COLUMNS],
    )
    user_histories = blocks.groupBy("user_id").agg(
        sort_array(collect_list(history)).alias("histories")
    )
    candidates = [
        head(name, layout.max_candidates("block")).alias(name)
        for name in _CANDIDATE_COLUMNS
    ]
    return user_histories.unionByName(
        blocks.select("user_id", "block", *candidates), allowMissingColumns=True
    )


def _build_batch_samples(
    update: DataFrame, layout: PeriodLayout, in_order: bool
) -> DataFrame:
    """Build samples starting at each user's earliest new block. Blocks from previous batches have null candidates."""
    new_block_entry = when(
        isnotnull("block"), struct("block", struct(*_CANDIDATE_COLUMNS))
    )
    users = update.groupBy("user_id").agg(
        flatten(collect_list("histories")).alias("histories"),
        map_from_entries(collect_list(new_block_entry)).alias("new"),
    )

    def with_candidates(block: Column) -> Column:
        candidates = try_element_at("new", block["block"])
        return reduce(
            lambda acc, name: acc.withField(name, candidates[name]),
            _CANDIDATE_COLUMNS,
            block,
        )

    first_new_block = array_min(map_keys("new"))
    if in_order:
        is_late = size(
            F.filter("histories.block", lambda block: block >= first_new_block)
        ) > size("new")
        first_new_block = when(is_late, raise_error(lit(_LATE_BLOCK_ERROR))).otherwise(
            first_new_block
        )
    blocks = transform("histories", with_candidates)
    start_block = greatest(first_new_block, lit(1))
    return history_as_of(
        with_columns_no_inline(users, blocks=blocks, first=start_block),
        "first",
        layout.blocks - 1,
        layout,
    )


def _get_latest_block_histories(parts: DataFrame) -> DataFrame:
    histories = [max_by(name, "_part").alias(name) for name in _HISTORY_COLUMNS]
    candidates = [
        first(name, ignorenulls=True).alias(name) for name in _CANDIDATE_COLUMNS
    ]
    return parts.groupBy("user_id", "block").agg(*histories, *candidates)


def start_period_sample_stream(
    blocks: DataFrame,
    root: str,
    layout: PeriodLayout = DEFAULT_LAYOUT,
    in_order: bool = True,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingTable:
    """Append samples for incoming blocks to a table. The result is independent of micro-batch boundaries.

    With ``in_order``, each user's blocks must arrive in order, so samples are unique and reads need no merge; a late
    block fails the query. Otherwise, a late block updates the histories of subsequent blocks.
    """
    build_samples = partial(_build_batch_samples, layout=layout, in_order=in_order)
    merge = (lambda parts: parts) if in_order else _get_latest_block_histories
    return upsert_stream(
        stream_history_state(blocks, layout),
        root,
        ["user_id", "block"],
        build_samples,
        merge,
        trigger,
    )
