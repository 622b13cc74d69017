"""Exact substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so text is sharded by content. A window's anchor
is its minimizer, the smallest hash of any short word n-gram in it, so equal windows have equal anchors.
Adjacent windows usually share an anchor and are shuffled together as one segment. All occurrences of a window
therefore land in the same shard, and a segment whose anchor occurs in no other document is not shuffled at all.

Segments are deduplicated before the shuffle. If an anchor is still skewed beyond the shard size, as happens
with common phrases, its segments are split into single windows and redistributed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from seqrec.functions.batches import Ragged
from seqrec.functions.columns import let, struct_of
from seqrec.llm.corpus import (
    join_by_key,
    select_id_and_text,
    low_disk_usage_conf,
    lookup,
    get_num_partitions,
    row_key,
    get_num_tasks,
    split_words,
)
from seqrec.llm.fm_index import FMIndex
from seqrec.llm.words import (
    run_positions,
    sequence_hashes,
    slice_text_batches,
    word_hashes,
)
from seqrec.runtime import (
    with_columns_no_inline,
    materialize,
    materialize_measured,
    repartition_if_small,
)

_SEGMENT_KEY_COLUMNS = ["anchor", "variant"]
_LIST_ENTRY_BYTES = 40


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(
    texts: pa.Array, window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, word offset, word count and anchor of each run of windows that share an anchor."""
    hashes, lengths = word_hashes(texts)
    ngrams_per_window = window - anchor_words + 1
    window_counts = np.maximum(lengths - window + 1, 0)
    text_offsets = np.cumsum(lengths) - lengths
    anchors = _sliding_minimum(
        sequence_hashes(hashes, anchor_words), ngrams_per_window
    )[run_positions(text_offsets, window_counts)]
    window_offsets = np.cumsum(window_counts) - window_counts
    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = anchors[1:] != anchors[:-1]
    is_run_start[window_offsets[window_counts > 0]] = True
    starts = np.flatnonzero(is_run_start)
    # Split long runs, since periodic text keeps the same anchor indefinitely.
    chunk_counts = -(-np.diff(starts, append=len(anchors)) // ngrams_per_window)
    starts = np.repeat(starts, chunk_counts) + ngrams_per_window * run_positions(
        np.zeros_like(chunk_counts), chunk_counts
    )
    text_idx = np.searchsorted(window_offsets, starts, side="right") - 1
    sizes = np.diff(starts, append=len(anchors)) + window - 1
    return (
        text_idx,
        starts - window_offsets[text_idx],
        sizes,
        anchors[starts].view(np.int64),
    )


def _extract_shared_segments(
    passages: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Extract the segments whose anchor occurs in more than one document.

    Passages and segments both have their document's key (``row``), their ``start`` offset in it, and their ``text``.
    """

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            text_idx, *run_cols = _find_anchor_runs(batch["text"], window, anchor_words)
            yield pa.record_batch(
                [batch["key"].take(text_idx), *run_cols],
                names=["key", "first", "size", "anchor"],
            )

    join_key = struct("row", "start")
    keyed = repartition_if_small(passages).select(join_key.alias("key"), "text")
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, first bigint, size bigint, anchor bigint"
    runs = materialize(keyed.mapInArrow(find_runs, schema), "runs")
    in_multiple_docs = F.min("key.row.doc_id") < F.max("key.row.doc_id")
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(in_multiple_docs.alias("shared"))
        .filter("shared")
        .select("anchor")
    )
    shared_runs = lookup(runs, shared_anchors, "anchor", "semi").groupBy("key")
    shared_runs = shared_runs.agg(
        sort_array(collect_set(struct("first", "size", "anchor"))).alias("runs")
    )

    joined = join_by_key(
        passages, join_key, shared_runs, "inner", size("runs") * _LIST_ENTRY_BYTES
    )
    exploded = with_columns_no_inline(joined, words=split_words("text")).select(
        "row", "start", "words", inline("runs")
    )
    text = array_join(
        F.slice("words", (col("first") + 1).cast("int"), col("size").cast("int")), " "
    )
    segments = exploded.select(
        "row",
        (col("start") + col("first")).alias("start"),
        "anchor",
        "size",
        text.alias("text"),
    )
    return materialize(segments.withColumn("variant", xxhash64("text")), "segments")


def _build_bounded_segments(
    texts: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Build candidate duplicate segments, splitting anchors with more than ``shard_words`` of distinct text."""
    passages = texts.select(
        row_key().alias("row"), lit(0).cast("bigint").alias("start"), "text"
    )
    segments = _extract_shared_segments(
        passages.filter(isnotnull("row.doc_id")), window, max(window // 3, 1)
    )
    anchor_sizes = (
        segments.select(*_SEGMENT_KEY_COLUMNS, "size")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("size").alias("load"))
    )
    skewed_anchors, [num_skewed] = materialize_measured(
        anchor_sizes.filter(col("load") > shard_words), "crowded", count("*")
    )
    if not num_skewed:
        return segments
    to_split = lookup(segments, skewed_anchors, "anchor", "semi").select(
        "row", "start", "text"
    )
    return lookup(segments, skewed_anchors, "anchor", "anti").unionByName(
        _extract_shared_segments(to_split, window, window)
    )


def _find_matches_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Build an FM-index over the candidate source segments and query it with the candidate duplicates."""
    shard = shard.sort_by("first_doc").combine_chunks()
    first_doc = shard["first_doc"].to_numpy()
    last_doc = shard["last_doc"].to_numpy()
    _, anchor_first_row, anchor_idx = np.unique(
        shard["anchor"].to_numpy(), return_index=True, return_inverse=True
    )
    anchor_last_doc = last_doc[anchor_first_row]
    np.maximum.at(anchor_last_doc, anchor_idx, last_doc)
    is_source = first_doc < anchor_last_doc[anchor_idx]
    is_query = last_doc > first_doc[anchor_first_row][anchor_idx]

    words = pc.split_pattern(shard["text"].chunk(0), " ")
    encoded = words.flatten().dictionary_encode()
    sizes = words.value_lengths().to_numpy().astype(np.int64)
    sources, queries = (
        Ragged(encoded.indices.to_numpy()[np.repeat(mask, sizes)], sizes[mask])
        for mask in (is_source, is_query)
    )
    _, source_idx = FMIndex(
        sources, len(encoded.dictionary), window
    ).matching_statistics(queries)

    positions = queries.places
    starts = np.flatnonzero((np.diff(source_idx, prepend=-1) != 0) | (positions == 0))
    counts = np.diff(starts, append=len(source_idx))
    segment_idx = np.flatnonzero(is_query)[queries.owners[starts]]
    source_id = first_doc[is_source][source_idx[starts]]
    match_cols = {
        "first": positions[starts],
        "size": counts + window - 1,
        "source_id": source_id,
    }
    intervals = pa.table(
        {name: shard[name].take(segment_idx) for name in _SEGMENT_KEY_COLUMNS}
        | match_cols
    )
    return intervals.filter(
        (source_idx[starts] >= 0) & (source_id < last_doc[segment_idx])
    )


def _merged(spans: Column) -> Column:
    """Merge adjacent spans that overlap or touch and have the same source."""

    def extends_previous(index: Column) -> Column:
        prev = get(spans, index - 1)
        curr = get(spans, index)
        return (
            (prev["source_id"] == curr["source_id"]) & (prev["end"] >= curr["start"])
        ).eqNullSafe(True)

    first_spans = F.filter(spans, lambda _, i: ~extends_previous(i))
    last_spans = F.filter(spans, lambda _, i: ~extends_previous(i + 1))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _find_repeated_spans(
    segments: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return, per row ``key``, the word ``spans`` that also occur in an earlier document, sorted by start and end."""
    doc_id = col("row.doc_id")
    total_words = (
        segments.select(*_SEGMENT_KEY_COLUMNS, "size")
        .distinct()
        .agg(F.sum("size"))
        .first()[0]
    )
    num_shards = get_num_partitions(total_words, shard_words)
    distinct_segments = segments.groupBy(
        *_SEGMENT_KEY_COLUMNS, col("text").cast("binary").alias("text")
    ).agg(F.min(doc_id).alias("first_doc"), F.max(doc_id).alias("last_doc"))
    matches = (
        distinct_segments.withColumn(
            "shard", pmod(xxhash64("anchor"), lit(num_shards)).cast("int")
        )
        .repartitionById(get_num_tasks(segments.sparkSession, num_shards), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_matches_in_shard(shard, window),
            "anchor bigint, variant bigint, first bigint, size bigint, source_id bigint",
        )
        .groupBy(*_SEGMENT_KEY_COLUMNS)
        .agg(collect_list(struct("first", "size", "source_id")).alias("matches"))
    )
    matched_segments = lookup(
        segments.select("row", "start", *_SEGMENT_KEY_COLUMNS),
        materialize(matches, "matches"),
        _SEGMENT_KEY_COLUMNS,
        "inner",
    )
    start = col("start") + col("first")
    span = struct_of(start=start, end=start + col("size"), source_id="source_id")
    spans = matched_segments.select("row", "start", inline("matches")).filter(
        col("source_id") < doc_id
    )
    return spans.groupBy(col("row").alias("key")).agg(
        let(sort_array(collect_set(span)), _merged).alias("spans")
    )


def _words_outside_spans(words: Column, spans: Column) -> Column:
    def slice_gap(start: Column, end: Column) -> Column:
        return F.slice(
            words, (start + 1).cast("int"), greatest(end - start, lit(0)).cast("int")
        )

    gap_starts = concat(lit([0]), spans["end"])
    gap_ends = concat(spans["start"], array(size(words)))
    return flatten(zip_with(gap_starts, gap_ends, slice_gap))


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_words: int = 500_000
) -> DataFrame:
    """Remove every word in a run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words``,
    ``n_removed`` and the removed ``spans``: word ranges [``start``, ``end``) first seen in ``source_id``. Spans
    may overlap. Words are compared without normalization, always against the input rather than the deduplicated text.

    A null or empty text has no words. Texts shorter than a window are kept in full, as are repeats within one
    document. Rows that share an id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Other columns are ignored, and empty input gives empty output. ``shard_words`` doesn't affect the result.
    """
    texts = select_id_and_text(docs)
    with low_disk_usage_conf(docs.sparkSession):
        spans = _find_repeated_spans(
            _build_bounded_segments(texts, window, shard_words), window, shard_words
        )
        with_spans = repartition_if_small(
            join_by_key(
                texts, row_key(), spans, "left", size("spans") * _LIST_ENTRY_BYTES
            )
        )
    words_col = col("words")
    spans_col = col("spans")
    with_words = with_columns_no_inline(with_spans, words=split_words("text"))
    return with_columns_no_inline(
        with_words,
        kept=when(spans_col.isNull(), words_col).otherwise(
            _words_outside_spans(words_col, spans_col)
        ),
    ).select(
        "doc_id",
        array_join("kept", " ").alias("text"),
        size(words_col).cast("bigint").alias("n_words"),
        (size(words_col) - size("kept")).cast("bigint").alias("n_removed"),
        coalesce(spans_col, array()).alias("spans"),
    )
