"""Mix sources to target weights in blocks of a fixed number of words, using only DataFrame functions.

1. Each source's documents are randomly ordered, concatenated and split into blocks.
2. Every slot of every output shard samples a source in proportion to the targets. Sampling is stratified
   over the whole mix: a shard's counts are multinomial, conditioned on all totals meeting their targets.
3. A source's slots are numbered across shards, and each epoch over the source maps those numbers through
   its own pseudorandom permutation of the blocks, so an epoch samples blocks without replacement.
4. Slots are joined to blocks by index.

Only sizes and positions are shuffled, and a large source spreads over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from seqrec.functions.columns import (
    ColumnLike,
    as_column,
    let,
    trunc_div,
    unique_column_name,
)
from seqrec.functions.randomness import DEFAULT_SEED, random_bits
from seqrec.llm.corpus import (
    WORD_PATTERN,
    join_by_key,
    select_id_and_text,
    lookup,
    get_num_partitions,
    row_key,
    text_or_empty,
    split_words,
)
from seqrec.operators.ordering import join_small_summary, running_totals
from seqrec.runtime import (
    get_default_parallelism,
    with_columns_no_inline,
    create_local_df,
    materialize,
)

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

MAX_SOURCES = 100_000
_SWAP_STEPS = 24
_SLOTS_PER_TASK = 1 << 20
_PLAN_SCHEMA = (
    "source_no int, source string, source_size bigint, target double, quota bigint, "
    "source_start bigint, first_slot bigint"
)


class Mix(NamedTuple):
    """The result of mixing: the sampled ``spans``, and usage statistics per input row in ``documents``.

    A span is ``length`` words of a document, starting at word ``start``. It is placed at ``offset`` in block
    ``slot`` of output ``shard``, and belongs to one ``epoch`` over its ``source``. ``copies`` counts the epochs that
    include a document's middle word. ``key`` identifies the row, and ``first`` is its word offset in its source.
    """

    documents: DataFrame
    spans: DataFrame


def cyclic_weights(*pattern: float) -> Weights:
    """Assign the weights in ``pattern`` round-robin to the sources, in code point order with null last."""
    return lambda sources: [weight for _, weight in zip(sources, cycle(pattern))]


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``share`` of the total size by weight, redistributing anything above ``max_epochs`` of a source."""
    caps, weights = [Fraction(max_epochs) * size for size in sizes], [
        Fraction(weight) for weight in weights
    ]
    targets = [Fraction(0)] * len(sizes)
    budget = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        targets[i] = min(caps[i], budget * weights[i] / remaining_weight)
        budget = budget - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def permute_index(index: ColumnLike, size: ColumnLike, key: ColumnLike) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which needs no lookup table at any size.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        pivot = shiftrightunsigned(xxhash64(as_column(key), step), 1)

        def maybe_swap(partner: Column) -> Column:
            swap_hash = xxhash64(as_column(key), step, greatest(position, partner))
            return when(swap_hash < 0, partner).otherwise(position)

        return let(pmod(pivot - position, as_column(size)), maybe_swap)

    return aggregate(
        lit(list(range(_SWAP_STEPS))), as_column(index).cast("bigint"), swap_or_not
    )


def _bisect_right(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_array = from_json(lit(str(list(bounds))), "array<bigint>")
    strides = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda n, step: when(
            get(bounds_array, n + step - 1) <= value, n + step
        ).otherwise(n),
    )


def _build_source_plan(
    sizes: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: float,
    block_words: int,
) -> tuple[DataFrame, list[int]]:
    """Return the sampling plan, with one row per source, and each source's slot count."""
    totals = dict(sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources; group them first")
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    word_counts = [totals[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if min(source_weights, default=0) < 0:
        raise ValueError("Weights must not be negative")
    targets = compute_capped_targets(word_counts, source_weights, share, max_epochs)

    def count_slots(quota: int, size: int) -> int:
        epochs, remainder = divmod(quota, size or 1)
        return epochs * -(-size // block_words) + -(-remainder // block_words)

    quotas = [int(target) for target in targets]
    slot_counts = list(map(count_slots, quotas, word_counts))
    offsets = accumulate(word_counts, initial=0), accumulate(slot_counts, initial=0)
    rows = zip(
        range(len(names)), names, word_counts, map(float, targets), quotas, *offsets
    )
    return create_local_df(sizes.sparkSession, rows, _PLAN_SCHEMA), slot_counts


def _count_slots_per_shard(
    spark: SparkSession, slot_counts: Sequence[int], shard_blocks: int, seed: int
) -> DataFrame:
    """Return the slot ``count`` per ``shard`` and ``source_no``, with the running total in ``through``."""
    total = sum(slot_counts)
    num_tasks = max(
        get_num_partitions(total, _SLOTS_PER_TASK), get_default_parallelism(spark)
    )
    all_slots = spark.range(total, numPartitions=num_tasks)
    permuted = with_columns_no_inline(
        all_slots,
        ticket=permute_index("id", max(total, 1), random_bits(seed, "mix sources")),
    )
    source_no = _bisect_right(list(accumulate(slot_counts)), col("ticket"))
    counts = permuted.groupBy(
        trunc_div("id", shard_blocks).alias("shard"), source_no.alias("source_no")
    ).count()
    # Each row later explodes into many slots, so Spark must not coalesce these small partitions.
    return running_totals(
        counts, ["source_no", "shard"], {"through": "count"}
    ).repartition(num_tasks, "shard")


def _sample_blocks(
    counts: DataFrame, plan: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return each slot's ``shard``, ``source_no``, ``epoch``, ``block`` and remaining source quota (``room``)."""
    slots = counts.select(
        "shard",
        "source_no",
        explode(expr("sequence(through - count, through - 1)")).alias("n"),
    )
    slot_index = col("n") - col("first_slot")
    num_blocks = trunc_div(col("source_size") + block_words - 1, block_words)
    indexed_slots = with_columns_no_inline(
        join_small_summary(slots, plan, ["source_no"]).withColumns(
            {"epoch": trunc_div(slot_index, num_blocks), "i": slot_index % num_blocks}
        ),
        full=trunc_div("source_size", block_words),
        order=random_bits(seed, "mix blocks", "source", "epoch"),
    )
    # A source's partial block comes last in every epoch, so the word count before any slot is known.
    block = when(col("i") < col("full"), permute_index("i", "full", "order")).otherwise(
        col("i")
    )
    remaining_quota = (
        col("quota") - col("epoch") * col("source_size") - col("i") * block_words
    )
    return indexed_slots.select(
        "shard",
        "source_no",
        "epoch",
        block.alias("block"),
        remaining_quota.alias("room"),
    )


def _split_at_block_boundaries(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Return one row per document and overlapping ``block``, covering ``offset`` up to ``end`` in that block."""
    doc_start = col("first")
    size = col("size")
    block_start = col("block") * block_words
    blocks = sequence(
        trunc_div(doc_start, block_words), trunc_div(doc_start + size - 1, block_words)
    )
    return (
        doc_offsets.filter(size > 0)
        .withColumn("block", explode(blocks))
        .withColumn("offset", greatest(doc_start - block_start, lit(0)))
        .withColumn("end", least(doc_start + size - block_start, lit(block_words)))
        .withColumn("start", block_start + col("offset") - doc_start)
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 4.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = DEFAULT_SEED,
) -> Mix:
    """Sample ``share`` times the corpus's word count, allocated across ``source`` values by weight.

    ``weights`` maps sources to weights (0 if missing), or is a function from the list of sources to their weights.
    Each source is capped at ``max_epochs`` epochs and contributes exactly its target, rounded down. More than
    ``MAX_SOURCES`` sources raise ``ValueError``. The mix depends only on the input rows and the seed.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never sampled; long
    texts span multiple blocks. Rows with null or duplicate ids each count as a document. Columns other than
    ``doc_id``, ``text`` and ``source`` are ignored, and empty input gives an empty mix.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    sizes = materialize(
        docs.select(row_key().alias("key"), col("source").cast("string"), size), "sizes"
    )
    plan, slot_counts = _build_source_plan(
        sizes, weights, share, max_epochs, block_words
    )

    randomized = join_small_summary(sizes, plan, ["source"]).withColumn(
        "lot", random_bits(seed, "mix documents", "key")
    )
    doc_offsets = running_totals(
        randomized, ["source_no", "lot"], {"through": "size"}
    ).withColumn("first", col("through") - col("size") - col("source_start"))
    counts = _count_slots_per_shard(docs.sparkSession, slot_counts, shard_blocks, seed)
    shard_window = Window.partitionBy("shard").orderBy(
        random_bits(seed, "mix slots", "source_no", "epoch", "block")
    )
    sampled = _sample_blocks(counts, plan, block_words, seed).withColumn(
        "slot", row_number().over(shard_window) - 1
    )

    length = greatest(least("end", coalesce("room", lit(0))) - col("offset"), lit(0))
    pieces = _split_at_block_boundaries(doc_offsets, block_words).join(
        sampled, ["source_no", "block"], "left"
    )
    pieces = pieces.withColumn("length", length)
    spans = pieces.filter(col("length") > 0)
    span_columns = [
        "shard",
        "slot",
        "offset",
        "source",
        "epoch",
        "key.doc_id",
        "start",
        "length",
        "key",
        "first",
    ]
    return Mix(
        _compute_document_usage(doc_offsets, pieces), spans.select(*span_columns)
    )


def _compute_document_usage(doc_offsets: DataFrame, pieces: DataFrame) -> DataFrame:
    doc_columns = ["key", "source", "size", "source_size", "target"]
    has_midpoint = (trunc_div("size", 2) - col("start")).between(0, col("length") - 1)
    usage = pieces.groupBy(*doc_columns, "first").agg(
        F.sum("length").alias("taken"), count_if(has_midpoint).alias("copies")
    )
    empty_docs = doc_offsets.filter(col("size") == 0).select(
        *doc_columns, lit(0).alias("taken"), lit(0).alias("copies")
    )
    return (
        usage.drop("first")
        .unionByName(empty_docs)
        .select("key.doc_id", *doc_columns[1:], "taken", "copies", "key")
    )


def get_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the mix as unmodified rows of ``docs``, each repeated once per time its middle word was sampled."""
    copies_col = unique_column_name(docs, "copies")
    copy_counts = mix.documents.groupBy("key").agg(
        F.round(avg("copies")).cast("int").alias(copies_col)
    )
    sampled_docs = join_by_key(
        docs, row_key(), copy_counts.filter(col(copies_col) > 0), "inner"
    )
    return sampled_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(copies_col)


def get_mixed_blocks(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the exact mix as blocks: ``shard``, ``slot``, ``source`` and ``texts``, with one text per document."""
    span = struct("shard", "slot", "source", "offset", "start", "length")
    doc_spans = mix.spans.groupBy("key", "source", "first").agg(
        collect_list(span).alias("spans")
    )
    texts = select_id_and_text(docs).distinct().select(row_key().alias("key"), "text")
    tokenized = with_columns_no_inline(
        lookup(doc_spans, texts, "key"), words=split_words("text")
    ).select("words", inline("spans"))
    text = array_join(
        F.slice("words", (col("start") + 1).cast("int"), col("length").cast("int")), " "
    )
    sorted_spans = sort_array(collect_list(struct("offset", text.alias("text"))))
    return tokenized.groupBy("shard", "slot", "source").agg(
        sorted_spans["text"].alias("texts")
    )
