import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seqrec.functions.batches import Ragged
from seqrec.llm import queries, queries_sql
from seqrec.llm.fm_index import FMIndex, WaveletTree
from seqrec.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    collect_multiset,
    run_corpus_sql,
    documents,
    make_edge_case_documents,
    make_random_words,
    split_words,
    text_of,
)

RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_removed")
PASSAGES = st.lists(st.lists(st.integers(0, 3), max_size=25), min_size=1, max_size=5)


def to_ragged_array(passages):
    return Ragged(
        np.array(sum(passages, []), np.int32),
        np.array([len(passage) for passage in passages]),
    )


def brute_force_dedup(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: row[0],
        reverse=True,
    ):
        min_doc_ids |= dict.fromkeys(get_ngrams(split_words(text)), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        yield doc_id, text_of(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    symbols = np.unique(rng.zipf(1.5, 50_000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 200)
    ends = rng.integers(0, 50_001, (2, 200))
    expected = [
        [(symbols[:end] == symbol).sum() for symbol, end in zip(query_symbols, row)]
        for row in ends
    ]
    assert tree.rank(query_symbols, ends).tolist() == expected
    probabilities = np.bincount(symbols) / len(symbols)
    assert (
        tree.bits.nbytes * 8 / len(symbols)
        < -(probabilities @ np.log2(probabilities)) + 1
    )


@settings(deadline=None)
@given(PASSAGES.filter(any), PASSAGES, st.integers(1, 9))
def test_matching_statistics_match_brute_force(
    indexed_passages, query_passages, max_length
):
    def find_passage_ids(pattern):
        return [
            i
            for i, passage in enumerate(indexed_passages)
            if bytes(pattern) in bytes(passage)
        ]

    expected = []
    for window in (
        passage[i : i + max_length]
        for passage in query_passages
        for i in range(len(passage))
    ):
        length = max(n for n in range(len(window) + 1) if find_passage_ids(window[:n]))
        expected.append(
            (length, find_passage_ids(window)[0] if length == max_length else -1)
        )
    assert (
        list(
            zip(
                *FMIndex(
                    to_ragged_array(indexed_passages), 4, max_length
                ).matching_statistics(to_ragged_array(query_passages))
            )
        )
        == expected
    )


def test_passage_deduplication_matches_brute_force(either_spark):
    passage = make_random_words(1, 120)
    intra_doc_passage = make_random_words(2, 60)
    rows = [
        (10, text_of(make_random_words(10, 30), passage, make_random_words(11, 30))),
        (11, text_of(make_random_words(12, 5), passage[:49], make_random_words(13, 5))),
        (12, text_of(passage[70:], make_random_words(14, 80), passage[3:53])),
        (13, text_of(passage[100:], make_random_words(14, 40))),
        (14, text_of(passage).upper()),
        (15, text_of(intra_doc_passage, intra_doc_passage)),
        (16, "la " * 300),
        (17, "la " * 50 + "end"),
        *make_edge_case_documents(),
    ]
    deduplicated_df = remove_repeated_passages(
        documents(either_spark, rows), shard_words=1000
    )
    assert collect_multiset(deduplicated_df, *RESULT_COLUMNS) == Counter(
        brute_force_dedup(rows, 50)
    )
    spans = deduplicated_df.filter("doc_id = 13").first().spans
    assert (spans[0].start, spans[-1].end, {span.source_id for span in spans}) == (
        0,
        60,
        {12},
    )


@pytest.mark.parametrize("window", [1, 9])
def test_skewed_anchors_are_repartitioned(spark, window):
    rng = random.Random(window)
    rows = [
        (
            rng.randrange(100),
            text_of(make_random_words(i, rng.randrange(60), vocabulary=3)),
        )
        for i in range(80)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window, shard_words=700
    )
    assert collect_multiset(deduplicated_df, *RESULT_COLUMNS) == Counter(
        brute_force_dedup(rows, window)
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_sql(spark, small_dir):
    expected = run_corpus_sql(queries_sql.TEXTS_WITHOUT_REPEATED_PASSAGES, small_dir)
    assert_same_table(queries.substring_dedup(spark, small_dir).toArrow(), expected)
