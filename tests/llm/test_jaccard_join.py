import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seqrec.llm import jaccard_join, queries, queries_sql
from seqrec.llm.components import connected_components
from seqrec.llm.jaccard_join import (
    select_adaptive_prefixes,
    build_delta_index,
    drop_near_duplicates,
    find_near_duplicate_groups,
    order_shingles_by_frequency,
)
from seqrec.llm.shingles import count_shared_shingles, shingle_sets
from seqrec.runtime import create_local_df
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    collect_multiset,
    brute_force_components,
    run_corpus_sql,
    documents,
    make_edge_case_documents,
    make_random_words,
    get_shingles,
    text_of,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = [
            f"new{rng.randrange(10**9)}" for _ in range(rng.randrange(3))
        ]
    return words


def make_near_duplicate_clusters(seed: int) -> list[tuple]:
    """Generate chain- and star-shaped clusters of edited copies, many just above or below the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        members = [
            make_random_words(seed * 100 + cluster_id, rng.choice([12, 40, 150]))
        ]
        for _ in range(rng.choice([2, 8, 30])):
            members.append(
                apply_random_edits(
                    rng.choice(members),
                    rng.randrange(1 + len(members[0]) // 20) + 1,
                    rng,
                )
            )
        texts += map(text_of, members)
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(
    st.lists(st.text("aAb \n\x00é", max_size=40) | st.text(max_size=30), max_size=6),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, n):
    hashes, sizes = shingle_sets(pa.array(["skipped", *texts]).slice(1), n)
    hashed_sets = [
        set(hashes[end - size : end]) for size, end in zip(sizes, sizes.cumsum())
    ]
    reference_sets = [get_shingles(text, n) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_groups_match_brute_force(either_spark):
    short_docs = [
        (800, "One two"),
        (801, "one\tTWO "),
        (802, "one two three"),
        (803, "École"),
        (804, "école"),
    ]
    rows = make_near_duplicate_clusters(1) + short_docs + make_edge_case_documents()
    assert collect_multiset(
        find_near_duplicate_groups(documents(either_spark, rows)), *RESULT_COLUMNS
    ) == Counter(brute_force_components(rows))


def test_custom_threshold_with_small_vocabulary(spark):
    rows = [
        (i, text_of(make_random_words(i, 3 + i % 9, vocabulary=40))) for i in range(150)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), threshold=0.4, shingle_words=1
    )
    assert collect_multiset(groups_df, *RESULT_COLUMNS) == Counter(
        brute_force_components(rows, percent=40, n=1)
    )


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    words_a = make_random_words(1, 104)
    words_b = make_random_words(2, 104)
    rows = [
        (4, text_of(words_a)),
        (3, text_of(words_a[:79])),
        (2, text_of(words_b)),
        (1, text_of(words_b[:78])),
    ]
    df = documents(spark, [*rows, rows[2], (7, None), (8, None), (None, "no id")])
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        [(1,), (2,), (3,), (7,), (8,), (None,)]
    )


def test_large_group_avoids_all_pairs_verification(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    monkeypatch.setattr(jaccard_join, "_TILE_SHINGLES", 5000)
    rng = random.Random(3)
    base_words = make_random_words(3, 200)
    rows = [
        (i, text_of(apply_random_edits(base_words, 1 if i < 380 else 6, rng)))
        for i in range(400)
    ]
    assert collect_multiset(
        find_near_duplicate_groups(documents(spark, rows)), *RESULT_COLUMNS
    ) == Counter(brute_force_components(rows))
    assert sum(candidate_counts) < 2 * len(rows)


def test_prefixes_grow_only_while_posting_lists_are_short(spark):
    threshold = Fraction(3, 4)
    frequent_shingle_rows = [(10 + i, 12, list(range(100, 112))) for i in range(200)]
    rows = [(i, 16, [1, 2, 3, 4, 5, *range(100, 111)]) for i in (1, 2)]
    rows += [(i, 400, list(range(600, 1000))) for i in (3, 4)]
    sets_df = create_local_df(
        spark,
        rows + frequent_shingle_rows,
        "set_id bigint, size bigint, shingles array<bigint>",
    )
    members_df = order_shingles_by_frequency(sets_df, threshold).selectExpr(
        "*", "set_id AS group"
    )
    prefixes_df = select_adaptive_prefixes(
        members_df, build_delta_index(members_df, threshold), threshold
    )
    matches = dict(prefixes_df.select("set_id", "matches").collect())
    assert (matches[1], matches[3]) == (1, jaccard_join.MAX_MATCHES)


def test_counts_shingles_shared_with_other_documents(spark):
    rows = make_near_duplicate_clusters(2)
    doc_frequencies = Counter(
        shingle for _, text in rows for shingle in get_shingles(text)
    )
    shared_counts = {
        doc_id: sum(doc_frequencies[shingle] > 1 for shingle in get_shingles(text))
        for doc_id, text in rows
    }
    counts_df = count_shared_shingles(
        create_local_df(spark, rows, "doc_id bigint, text string"),
        5,
        doc_frequencies.total(),
    )
    assert dict(counts_df.collect()) == {
        doc_id: count for doc_id, count in shared_counts.items() if count
    }


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 200)],
        (100, 500),
    ]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_empty_input_and_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_near_duplicate_groups(documents(spark, []), threshold=0)


def test_query_matches_sql(spark, medium_dir):
    expected = run_corpus_sql(queries_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    assert_same_table(queries.jaccard_join(spark, medium_dir).toArrow(), expected)
