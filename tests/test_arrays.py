"""Compare array expressions with equivalent Python list operations across input lengths, including empty arrays."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import array, size

from seqrec.functions import arrays
from seqrec.runtime import create_local_df
from tests.comparison import evaluate_expressions

_RANDOM = random.Random(1)
ROWS = [
    (
        _RANDOM.choices(range(4), k=a_length),
        _RANDOM.choices(range(10, 99), k=b_length),
        n,
    )
    for a_length in (0, 1, 2, 5, 9)
    for b_length in (0, 1, 5)
    for n in (0, 1, 2, 5, 12)
]


def last(values: list, n: int) -> list:
    return values[max(len(values) - n, 0) :]


def drop_last(values: list, n: int) -> list:
    return values[: max(len(values) - n, 0)]


CASES = {
    "head": (lambda: arrays.head("a", "n"), lambda a, b, n: a[:n]),
    "drop_head": (lambda: arrays.drop_head("a", "n"), lambda a, b, n: a[n:]),
    "tail": (lambda: arrays.tail("a", "n"), lambda a, b, n: last(a, n)),
    "drop_tail": (lambda: arrays.drop_tail("a", "n"), lambda a, b, n: drop_last(a, n)),
    "positions": (lambda: arrays.positions("n"), lambda a, b, n: list(range(n))),
    "keep_oldest": (lambda: arrays.truncate_sequence("a", "n"), lambda a, b, n: a[:n]),
    "keep_newest": (
        lambda: arrays.truncate_sequence("a", "n", "newest"),
        lambda a, b, n: last(a, n),
    ),
    "gather_last": (
        lambda: arrays.gather_last("a"),
        lambda a, b, n: a[-1] if a else None,
    ),
    "gather": (
        lambda: arrays.gather_positions("b", "a"),
        lambda a, b, n: [b[i] if i < len(b) else None for i in a],
    ),
    "scatter": (
        lambda: arrays.scatter_position("a", "n", 77),
        lambda a, b, n: [77 if i == n else value for i, value in enumerate(a)],
    ),
    "true_positions": (
        lambda: arrays.true_positions(arrays.valid_mask("a")),
        lambda a, b, n: [i for i, value in enumerate(a) if value],
    ),
    "offsets": (
        lambda: arrays.offsets("a"),
        lambda a, b, n: [sum(a[:i]) for i in range(len(a) + 1)],
    ),
    "split_undoes_concat": (
        lambda: array(*arrays.jagged_split(arrays.jagged_concat("a", "b"), size("a"))),
        lambda a, b, n: [a, b],
    ),
    "concat_prefix": (
        lambda: arrays.jagged_concat_prefix("a", "b", "n"),
        lambda a, b, n: b[:n] + a + b[n:],
    ),
    "replace_tail": (
        lambda: arrays.jagged_replace_tail("a", "b"),
        lambda a, b, n: drop_last(a, len(b)) + b if len(b) <= len(a) else None,
    ),
    "drop_ends": (
        lambda: array(*arrays.jagged_drop_ends("a")),
        lambda a, b, n: [a[1:], a[:-1]],
    ),
    "to_dense": (
        lambda: arrays.jagged_to_dense("a", 5, -1),
        lambda a, b, n: (a + [-1] * 5)[:5],
    ),
    "trim_undoes_pad": (
        lambda: arrays.dense_to_jagged(arrays.jagged_to_dense("a", 9), size("a")),
        lambda a, b, n: a,
    ),
    "expand": (
        lambda: arrays.jagged_expand("b", 3),
        lambda a, b, n: (b + (b[-1:] or [0]) * 3)[:3],
    ),
    "pad_oldest_first": (
        lambda: arrays.truncate_pad("b", 3),
        lambda a, b, n: (last(b, 3) + [0] * 3)[:3],
    ),
    "pad_newest_first": (
        lambda: arrays.truncate_pad("b", 3, True),
        lambda a, b, n: (b[::-1] + [0] * 3)[:3],
    ),
    "recent_window": (
        lambda: array(*arrays.split_recent_window("a", 2, 1, "n")),
        lambda a, b, n: [drop_last(a[1:], n + 2), a[:1] + last(a[1:], n + 2)],
    ),
    "join_undoes_window": (
        lambda: arrays.join_recent_window(
            *arrays.split_recent_window("a", 2, 3, "n"), 3
        ),
        lambda a, b, n: a,
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression_matches_python_reference(spark, case):
    build_expr, reference_fn = CASES[case]
    df = create_local_df(spark, ROWS, "a array<int>, b array<int>, n int")
    assert evaluate_expressions(df, build_expr()) == [
        (reference_fn(*row),) for row in ROWS
    ]


def test_timestamps_stay_aligned_in_every_model_layout(spark):
    df = create_local_df(
        spark,
        [([1, 2, 3, 4, 5, 6], 2), ([10, 20, 30], 1)],
        "times array<int>, targets int",
    )
    layouts = [
        arrays.interleave("times", "times"),
        arrays.interleave_keep_targets("times", "times", "targets"),
        "times",
    ]
    training, inference, non_interleaved = zip(
        *evaluate_expressions(
            df, *[arrays.prepend_blank_context(times, 3) for times in layouts]
        )
    )
    assert training == (
        [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6],
        [0, 0, 0, 10, 10, 20, 20, 30, 30],
    )
    assert inference == (
        [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6],
        [0, 0, 0, 10, 10, 20, 20, 30],
    )
    assert non_interleaved == ([0, 0, 0, 1, 2, 3, 4, 5, 6], [0, 0, 0, 10, 20, 30])


def test_context_feature_is_padded_and_masked_for_short_sequences(spark):
    df = create_local_df(
        spark,
        [([1, 2, 3, 4], [8], [9]), ([1, 2, 3], [8], [9])],
        "ids array<int>, a array<int>, b array<int>",
    )
    features = [
        arrays.ContextFeature("a"),
        arrays.ContextFeature("b", width=2, min_length=4),
    ]
    assert evaluate_expressions(df, arrays.prepend_context("ids", features)) == [
        ([8, 9, 0, 1, 2, 3, 4],),
        ([8, 0, 0, 1, 2, 3],),
    ]


def test_target_slots_skip_action_tokens_when_interleaved(spark):
    df = create_local_df(spark, [([1, -1, 2, -2, 3, -3],)], "tokens array<int>")
    target_exprs = [
        arrays.take_target_slots("tokens", 2, interleaved)
        for interleaved in (True, False)
    ]
    assert evaluate_expressions(
        df, *target_exprs, arrays.take_target_slots("tokens", 0)
    ) == [([2, 3], [3, -3], [])]


def test_jagged_transpose_round_trips(spark):
    lists = [[1], [], [2, 3], [4], [5, 6, 7], []]
    transposed = arrays.jagged_transpose("lists", 2, 3)
    df = create_local_df(spark, [(lists,)], "lists array<array<int>>")
    assert evaluate_expressions(
        df, transposed, arrays.jagged_transpose(transposed, 3, 2)
    ) == [([[1], [4], [], [5, 6, 7], [2, 3], []], lists)]


def test_truncate_sequence_rejects_invalid_keep_option():
    with pytest.raises(ValueError, match="oldest"):
        arrays.truncate_sequence("a", 1, "middle")
