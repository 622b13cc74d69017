"""Sampling operators preserve structure, match their expected rates and are independent of input partitioning."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from seqrec.operators.sampling import REQUEST_KINDS, sparse_lengths
from seqrec.plans import sampling
from seqrec.plans.common_sql import RATING_SEQUENCES, WATCH_SEQUENCES
from seqrec.plans.quality import sampled_softmax_loss
from tests.comparison import (
    assert_within_binomial_tolerance,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def sequences(medium_dir) -> dict[int, dict]:
    rows = run_sql(
        f"WITH {RATING_SEQUENCES} SELECT * FROM sequences ORDER BY user_id", medium_dir
    )
    return {row["user_id"]: row for row in rows.to_pylist()}


@pytest.fixture(scope="module")
def windows(sequences) -> dict[int, list[int]]:
    return {
        user: row["ids"][:-1][-201:] for user, row in sequences.items() if row["n"] > 1
    }


def test_each_epoch_reshuffles_users_into_equal_shards(spark, medium_dir, windows):
    rows = collect_sorted_rows(sampling.shuffled_batches(spark, medium_dir))
    shard_size = len(windows) // 4
    expected_slots = [
        (epoch, worker, i // 128, i % 128)
        for epoch in (0, 1)
        for worker in range(4)
        for i in range(shard_size)
    ]
    assert [row[:4] for row in rows] == expected_slots
    first_epoch, second_epoch = (
        [row[4] for row in rows if row[0] == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and first_epoch[:shard_size] != sorted(
        first_epoch[:shard_size]
    )
    assert all(
        len(set(users)) == len(users) and set(users) <= set(windows)
        for users in (first_epoch, second_epoch)
    )


def test_block_split_yields_contiguous_shards_with_shuffled_read_order(
    spark, medium_dir, sequences
):
    rows = collect_sorted_rows(sampling.block_split_shards(spark, medium_dir))
    block_size = len(sequences) // 20
    train_size = round(0.8 * block_size)
    splits = (["train"] * train_size + ["test"] * (block_size - train_size)) * 20 + [
        "unused"
    ] * (len(sequences) % 20)
    assert [row[:3] for row in rows] == list(
        zip(sequences, range(len(sequences)), splits)
    )
    for split in ("train", "test", "unused"):
        assignments = [row[3:] for row in rows if row[2] == split]
        shard_size = 0 if split == "unused" else len(assignments) // 4
        assert set(assignments[4 * shard_size :]) <= {(None, None)}
        for worker in range(4 if shard_size else 0):
            shard = assignments[worker * shard_size : (worker + 1) * shard_size]
            assert (
                shard
                != sorted(shard)
                == [(worker, position) for position in range(shard_size)]
            )


def test_history_sampling_keeps_half_of_entries_and_preserves_alignment(
    spark, medium_dir, sequences
):
    target_flags = defaultdict(list)
    for user, position, new_position, *entry, is_target in collect_sorted_rows(
        sampling.sample_history_positions(spark, medium_dir)
    ):
        assert entry == [
            sequences[user][name][:-1][position] for name in ("ids", "stars", "times")
        ]
        assert new_position == len(target_flags[user])
        target_flags[user].append(is_target)
    assert all(
        flags == [False] * (len(flags) - 1) + [True] for flags in target_flags.values()
    )
    assert_within_binomial_tolerance(
        sum(map(len, target_flags.values())),
        sum(row["n"] - 1 for row in sequences.values()),
        0.5,
    )
    for user, row in sequences.items():
        assert_within_binomial_tolerance(len(target_flags[user]), row["n"] - 1, 0.5)


def test_longer_histories_are_truncated_more_often(spark, large_dir):
    watch_histories = run_sql(
        f"WITH {WATCH_SEQUENCES} SELECT user_id, ids FROM watchers ORDER BY user_id",
        large_dir,
    ).to_pylist()
    rows = collect_sorted_rows(sampling.stochastic_length_cut(spark, large_dir))
    for (user, length, kept_length, videos), expected in zip(
        rows, watch_histories, strict=True
    ):
        assert (user, length) == (expected["user_id"], min(len(expected["ids"]), 200))
        assert (
            kept_length in (length, min(length, 69))
            and videos == expected["ids"][-kept_length:]
        )
    truncation_probs = [
        1 - 200**1.6 / length**2 for _, length, _, _ in rows if length > 69
    ]
    assert_within_binomial_tolerance(
        sum(row[1] != row[2] for row in rows),
        len(truncation_probs),
        np.mean(truncation_probs),
        deviations=4,
    )


def test_uniform_negatives_cover_catalog_evenly(spark, medium_dir, windows):
    table = (
        sampling.uniform_negatives(spark, medium_dir)
        .orderBy("user_id", "position")
        .toArrow()
    )
    expected = [
        (user, position, item)
        for user, window in windows.items()
        for position, item in enumerate(window[1:])
    ]
    assert list(zip(*table.select([0, 1, 2]).to_pydict().values())) == expected
    negatives, collisions = (
        np.stack(table[name].to_numpy()) for name in ("negative_ids", "collisions")
    )
    assert negatives.shape[1] == 128 and np.array_equal(
        collisions, negatives == table["positive_id"].to_numpy()[:, None]
    )
    ids, counts = np.unique(negatives, return_counts=True)
    assert (
        ids.tolist()
        == run_sql("SELECT movie_id FROM movies ORDER BY 1", medium_dir)[
            "movie_id"
        ].to_pylist()
    )
    for count in (
        counts.min(),
        counts.max(),
        np.sum(negatives[:, 1:] == negatives[:, :-1]),
        np.sum(negatives[1:] == negatives[:-1]),
    ):
        assert_within_binomial_tolerance(count, negatives.size, 1 / len(ids))


def test_in_batch_negatives_ignore_item_frequency(spark, medium_dir, windows):
    batch_by_user = {user: i // 128 for i, user in enumerate(windows)}
    pools = defaultdict(Counter)
    for user, window in windows.items():
        pools[batch_by_user[user]].update(item for item in window if item)
    rows = collect_sorted_rows(sampling.in_batch_negatives(spark, medium_dir))
    assert [row[:5] for row in rows] == [
        (user, position, batch_by_user[user], len(pools[batch_by_user[user]]), item)
        for user, window in windows.items()
        for position, item in enumerate(window[1:])
        if item
    ]
    assert all(row[5] in pools[row[2]] and row[6] == (row[4] == row[5]) for row in rows)
    for batch, pool in pools.items():
        is_singleton = [pool[row[5]] == 1 for row in rows if row[2] == batch]
        assert_within_binomial_tolerance(
            sum(is_singleton),
            len(is_singleton),
            np.mean([count == 1 for count in pool.values()]),
        )


def test_random_requests_are_uniform_within_bounds(spark, medium_dir):
    rows = sampling.random_request_samples(spark, medium_dir).collect()
    for kind in REQUEST_KINDS:
        for name, (min_len, max_len) in [
            ("history_ids", kind.history_lengths),
            ("candidate_ids", kind.candidate_counts),
        ]:
            id_lists = [row[name] for row in rows if row["kind"] == kind.name]
            for samples, lower, upper in [
                ([len(ids) for ids in id_lists], min_len, max_len),
                (np.concatenate(id_lists), 1, kind.largest_id),
            ]:
                if len(samples):
                    assert (
                        lower <= min(samples) <= lower + 2
                        and upper - 2 <= max(samples) <= upper
                    )
                    assert (
                        abs(np.mean(samples) - (lower + upper) / 2)
                        <= 5 * np.std(samples) / len(samples) ** 0.5
                    )


def test_sparsity_determines_length_range():
    assert [sparse_lengths(200, sparsity) for sparsity in (0, 0.25, 0.8, 1)] == [
        (0, 0),
        (0, 99),
        (120, 199),
        (200, 200),
    ]
