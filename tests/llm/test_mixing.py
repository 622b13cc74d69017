from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from seqrec.llm import queries
from seqrec.llm.corpus import read_corpus_table
from seqrec.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    get_mixed_blocks,
    get_mixed_documents,
    permute_index,
    cyclic_weights,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    make_random_words,
    split_words,
    text_of,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SIZES_AND_WEIGHTS = st.lists(
    st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=8
)


def corpus():
    sources = ["big", "big", "big", "Z", "é", None]
    rows = [
        (i, text_of(make_random_words(i, 5 + i * 13 % 60)), sources[i % 6])
        for i in range(300)
    ]
    return (
        rows
        + [(*row, "odd") for row in make_edge_case_documents()]
        + [(1000, " ", "blank")]
    )


def compute_expected_targets(sizes, weights, budget_ratio, max_epochs):
    targets = budget_ratio * sum(sizes) * np.array(weights) / sum(weights)
    caps = max_epochs * np.array(sizes, float)
    while (excess := np.maximum(targets - caps, 0).sum()) > 1e-9:
        targets = np.minimum(targets, caps)
        uncapped_weights = np.array(weights) * (targets < caps)
        targets += excess * uncapped_weights / max(uncapped_weights.sum(), 1)
    return targets


def assert_meets_targets(rows, allocations):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    targets = compute_expected_targets(
        [sizes[name] for name in names],
        [(5, 2, 1)[i % 3] for i in range(len(names))],
        1.5,
        2,
    )
    assert Counter((row.doc_id, row.size) for row in allocations) == Counter(
        (i, len(split_words(t))) for i, t, _ in rows
    )
    assert all(0 <= row.taken <= 2 * row.size for row in allocations)
    for name, target in zip(names, targets):
        source_rows = [row for row in allocations if row.source == name]
        assert all(
            row.source_size == sizes[name] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 1


@given(SIZES_AND_WEIGHTS, st.sampled_from([0.5, 1.5, 3]))
def test_capped_targets_match_iterative_redistribution(sources, budget_ratio):
    sizes, weights = zip(*sources)
    targets = [
        float(target)
        for target in compute_capped_targets(sizes, weights, budget_ratio, 2)
    ]
    np.testing.assert_allclose(
        targets, compute_expected_targets(sizes, weights, budget_ratio, 2), atol=1e-6
    )


def test_permutations_are_bijective_and_uncorrelated_across_keys(spark):
    sizes_and_keys = "(1, 1), (2, 1), (999, 1), (999, 2)"
    cases_df = spark.sql(
        f"SELECT *, explode(sequence(0, n - 1)) AS i FROM VALUES {sizes_and_keys} t(n, k)"
    )
    permutations = defaultdict(list)
    for n, key, pos in (
        cases_df.orderBy("i").select("n", "k", permute_index("i", "n", "k")).collect()
    ):
        permutations[n, key].append(pos)
    assert all(
        sorted(permutation) == list(range(n))
        for (n, _), permutation in permutations.items()
    )
    assert (
        np.abs(
            np.corrcoef([permutations[999, 1], permutations[999, 2], range(999)])
            - np.eye(3)
        ).max()
        < 0.12
    )


def test_mix_meets_targets_regardless_of_plan_and_input_order(spark, large_spark):
    default_result, large_result = (
        mix_sources(
            documents(session, rows, SOURCE_DOCUMENT_SCHEMA),
            cyclic_weights(5, 2, 1),
            1.5,
            2,
            16,
            50,
        ).documents.collect()
        for session, rows in ((spark, corpus()), (large_spark, corpus()[::-1]))
    )
    assert_meets_targets(corpus(), default_result)
    assert Counter(default_result) == Counter(large_result)


def test_shards_have_full_blocks_and_multinomial_source_counts(spark):
    rows = [
        (i, text_of(f"{i}:{pos}" for pos in range(80)), "ab"[i % 2]) for i in range(400)
    ]
    df = documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    blocks = get_mixed_blocks(
        df, mix_sources(df, {"a": 3, "b": 1}, block_words=10, shard_blocks=40)
    ).collect()
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 40) for i in range(3200)
    ]
    assert {len(text_of(block.texts).split()) for block in blocks} == {10}
    word_counts = Counter(
        (block.source, word)
        for block in blocks
        for word in text_of(block.texts).split()
    )
    repeat_histogram = Counter(
        (source, count) for (source, _), count in word_counts.items()
    )
    assert repeat_histogram == {("a", 1): 8000, ("a", 2): 8000, ("b", 1): 8000}
    counts = np.bincount([block.shard for block in blocks if block.source == "b"])
    assert counts.mean() == 10 and 0.6 < counts.var() / (40 * 0.25 * 0.75) < 1.5


def test_document_level_mix_approximates_targets(either_spark):
    df = documents(either_spark, corpus(), SOURCE_DOCUMENT_SCHEMA)
    mix = mix_sources(
        df,
        {"big": 1, "Z": 9, None: 9, "odd": 50},
        share=1.8,
        max_epochs=2,
        block_words=64,
    )
    mixed_df = get_mixed_documents(df, mix)
    assert mixed_df.columns == df.columns
    doc_counts = collect_multiset(mixed_df, "doc_id", "text", "source")
    capped_source_docs = Counter(
        row for row in corpus() if row[2] in ("Z", None, "odd")
    )
    assert all(
        doc_counts[row] == 2 * n * bool(split_words(row[1]))
        for row, n in capped_source_docs.items()
    )
    assert not any(source == "é" for _, _, source in doc_counts)
    sampled_word_count = sum(
        n * len(split_words(text))
        for (_, text, source), n in doc_counts.items()
        if source == "big"
    )
    assert sampled_word_count == pytest.approx(
        mix.documents.filter(col("source") == "big").first().target, rel=0.1
    )


def test_empty_input_and_negative_weights(spark):
    empty_df = documents(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert (
        get_mixed_documents(empty_df, queries.build_training_mix(empty_df)).count() == 0
    )
    with pytest.raises(ValueError):
        mix_sources(
            documents(spark, [(1, "word", "a")], SOURCE_DOCUMENT_SCHEMA), {"a": -1}
        )


def test_query_meets_targets(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_meets_targets(rows, queries.source_mix(spark, medium_dir).collect())
