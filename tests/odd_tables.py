"""Small synthetic input tables for edge-case tests.

The logs are skewed: one user accounts for a third of each, much of it exact duplicates. The tables also
include nulls, padding and negative IDs, extreme timestamps, ties, zero and duplicate vectors, and
deliberately malformed lines.
"""

from __future__ import annotations

import json
import math
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqrec.models import saved_network
from seqrec.sources.tables import SCHEMAS

SKEWED_USER_ID = 7
TENSOR_SHAPES = {
    "position": (8192, 32),
    "time": (2049, 32),
    "gate_query": (16, 32),
    "gate_item": (16, 32),
    "gate_logit": (16, 16),
    "group_linear": (168, 33),
    "expansion": (16, 32),
}
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "007",
    "7",
    "é",
    "～",
    "\U0001f600",
    'x,"y"',
]
_RATING_VALUES = [half_stars / 2 for half_stars in range(1, 11)]
_NAN, _INFINITY = float("nan"), float("inf")


def _make_vector(rng: random.Random, dim: int) -> list[float]:
    return [rng.randint(-512, 512) / 1024 for _ in range(dim)]


def _ratings(rng: random.Random) -> list[tuple]:
    def make_user_ratings(user: int, count: int) -> list[tuple]:
        return [
            (
                user,
                rng.randint(-1, 330),
                rng.choice(_RATING_VALUES),
                rng.randint(0, 400) ** 3,
            )
            for _ in range(count)
        ]

    row_counts = {
        -3: 12,
        0: 11,
        1: 1,
        2: 2,
        3: 3,
        4: 10,
        5: 200,
        6: 201,
        8: 202,
        9: 203,
        SKEWED_USER_ID: 400,
        2**40: 15,
    }
    row_counts |= {user: rng.randint(1, 25) for user in range(10, 55)}
    rows = [
        row
        for user, count in row_counts.items()
        for row in make_user_ratings(user, count)
    ]
    rows += [(SKEWED_USER_ID, 5, 3.5, 390**3)] * 300
    rows += [(60, 1, None, 5), (60, 2, 4.0, None), (10, 3, None, None)]
    rows += [(61, movie, 0.5, 100) for movie in (0, 0, 9, 8, 0)]
    rows += [
        (62, movie, 5.0, time)
        for movie, time in enumerate([-(2**62) - 9, *range(-5, 6), 2**62 + 9])
    ]
    rows += [
        (63, 4, 2.0, 1),
        (63, 4, 4.5, 2),
        (64, 2, 1.0, 1),
        (64, 21, 4.0, 2),
        (65, 30, 4.0, 1),
    ]
    return rows


def _make_user_profiles(rng: random.Random) -> list[tuple]:
    def make_profile(user: int) -> tuple:
        numeric_fields = rng.choice([None, -1, 9, 10, 100]), rng.choice(
            [None, -1, 0, 3, 20, 21]
        )
        return (
            user,
            rng.randint(1, 30),
            rng.choice(_EDGE_CASE_STRINGS),
            *numeric_fields,
            *rng.choices(_EDGE_CASE_STRINGS, k=6),
        )

    return [make_profile(user) for user in [-3, 0, *range(2, 50), 900, 2**40]]


def _make_movies(rng: random.Random) -> list[tuple]:
    titles = [
        None,
        "",
        "x",
        "abc",
        "(1999)",
        " (1999)",
        "No year",
        'A, "B"  \U0001f600 (2001)',
        "w " * 20 + "(1980)",
    ]
    genres = [
        None,
        "",
        "|",
        "|b",
        "a|",
        "A",
        "a ",
        "～",
        "\U0001f600|x",
        "|".join("abcdefghijklmnopqrs"),
    ]
    regular_rows = [
        (movie, f"Film {movie} ({1900 + movie % 120})", rng.choice(genres))
        for movie in range(40, 320)
    ]
    return [
        (movie, titles[movie % len(titles)], rng.choice(genres))
        for movie in range(-1, 40)
        if movie != 13
    ] + regular_rows


def _make_book_reviews(rng: random.Random) -> list[tuple]:
    users = [*_EDGE_CASE_STRINGS, *map(str, range(60))]
    items = [*_EDGE_CASE_STRINGS[1:], *map(str, range(100, 150))]
    pairs = [(rng.choice(users), rng.choice(items)) for _ in range(420)]
    pairs += [(rng.choice(users), "bestseller") for _ in range(120)] + [
        ("a", "bestseller")
    ] * 100
    # Build a chain that cascades under k-core filtering: each removal drops only the next node below the threshold.
    for link in range(6):
        pairs += [(f"chain{link}", f"link{link}")] * 3 + [
            (f"chain{link + 1}", f"link{link}")
        ] * 2
    rows = [
        (*pair, float(rng.randint(1, 5)), rng.randint(0, 9) * 86_400) for pair in pairs
    ]
    return [*rows, ("a", "7", None, 0), ("a", "7", 3.0, None)]


def _make_watch_log(rng: random.Random) -> list[tuple]:
    row_counts = {
        -3: 30,
        0: 19,
        1: 40,
        2: 1,
        3: 5,
        4: 6,
        5: 10,
        6: 11,
        8: 20,
        9: 110,
        10: 111,
        11: 205,
        SKEWED_USER_ID: 500,
    }
    row_counts |= {2**40: 25, **{user: rng.randint(8, 30) for user in range(12, 36)}}
    users = [user for user, count in row_counts.items() for _ in range(count)]
    rng.shuffle(users)

    def make_event(line_no: int, user: int) -> tuple:
        log_index = {12: 0, 13: 3}.get(user, rng.choice([0, 0, 0, 1, 3]))
        video = rng.choice([0, -5, 10_000_001, 2**45, *range(1, 9)])
        flags = [0] * 8 if user == 14 else rng.choices([0, 0, 0, 1, 2, -1], k=8)
        play_time = rng.choice([None, 0, 29_999, 30_000, 60_000, 100_000])
        time = rng.randint(-30, 60) * 7_200_000 + rng.choice([-1, 0, 1])
        return (
            line_no,
            log_index,
            user,
            video,
            time,
            *flags,
            play_time,
            rng.choice([None, 0, -4, 15_000]),
        )

    return [make_event(3 * index - 50, user) for index, user in enumerate(users)]


def make_period_cells(
    rng: random.Random, num_candidates: int, history_length: int
) -> list[str]:
    """Generate the four CSV cells of an active period: item IDs and ratings for the candidates and the history."""
    cells = []
    for count in (num_candidates, history_length):
        cells.append(
            ",".join(
                str(rng.choice([0, 11_717, 11_718, rng.randrange(1_500_000)]))
                for _ in range(count)
            )
        )
        cells.append(
            ",".join(
                rng.choices(
                    ["0.5", "1", "3.4999", "3.5", "5.9", "6.0", "-1.5"], k=count
                )
            )
        )
    return cells


def format_period_line(cells: list[str]) -> str:
    return ",".join(f'"{cell}"' if "," in cell else cell for cell in cells)


def _make_period_lines(rng: random.Random) -> list[tuple]:
    def make_line_cells(
        active_prob: float, num_candidates: int, history_length: int
    ) -> list[str]:
        periods = [
            (
                make_period_cells(rng, num_candidates, history_length)
                if rng.random() < active_prob
                else [""] * 4
            )
            for _ in range(12)
        ]
        return [cell for period in periods for cell in period]

    valid_cells = make_line_cells(1, 2, 2)
    lines = [
        format_period_line(make_line_cells(0.6, rng.randint(1, 4), rng.randint(1, 5)))
        for _ in range(25)
    ]
    lines += [
        format_period_line(make_line_cells(1, 2050, 2100)),
        format_period_line(make_line_cells(0, 1, 1)),
        ",".join(f'"{c}"' for c in make_line_cells(0.5, 1, 2)),
    ]
    lines += [
        "",
        format_period_line(valid_cells[:47]),
        format_period_line([*valid_cells, ""]),
        format_period_line(valid_cells)[:-3],
        format_period_line(valid_cells) + ',"x',
    ]
    for invalid in [
        "",
        "1",
        "1,n/a",
        "1,-2",
        "1,2.0",
        "1,",
        "1, 2",
        "1,99999999999999999999",
    ]:
        lines.append(
            format_period_line([*valid_cells[:44], invalid, *valid_cells[45:]])
        )
    lines += [
        format_period_line([*valid_cells[:47], invalid])
        for invalid in ["1,NaN", "1,Infinity", "1,2d", "1,2,3"]
    ]
    return [
        (user - 2, -1 if line == "" else user % 3 * 2, line)
        for user, line in enumerate(lines)
    ]


def _make_sequence_records(rng: random.Random) -> list[tuple]:
    def make_record(user: int, length: int) -> tuple:
        sequences = [
            [rng.randint(-1, 330) for _ in range(length)],
            rng.choices(_RATING_VALUES, k=length),
            range(length),
        ]
        serialized = [
            rng.choice(["{}", "[{}]", "{},", " ,{} "]).format(
                rng.choice([",", ", "]).join(map(str, v))
            )
            for v in sequences
        ]
        return user, *serialized, float(rng.randint(-1, 3))

    rows = [make_record(rng.randint(-3, 25), rng.randint(0, 12)) for _ in range(60)]
    rows += [make_record(SKEWED_USER_ID, 5) for _ in range(40)] + [make_record(30, 260)]
    rows += [
        (31, "", "[]", " , ", 1.0),
        (32, "9999", "1", "1", 1.0),
        (None, "1", "1", "1", 1.0),
    ]
    rows += [(SKEWED_USER_ID, "1", "1", "1", time) for time in (None, _NAN, _INFINITY)]
    for invalid in [
        None,
        "1.0,2",
        "1,n/a",
        "1 2,3",
        "[1,2",
        "[[1,2]]",
        "1,2,3",
        "1,99999999999999999999",
    ]:
        rows.append((SKEWED_USER_ID, invalid, "1,2", "1,2", 99.0))
    rows += [(33, "1", invalid, "1", 1.0) for invalid in ("NaN", "Infinity", "1f", ".")]
    rng.shuffle(rows)
    return [(2 * record_id - 9, *row) for record_id, row in enumerate(rows)]


def _make_movie_vectors(rng: random.Random) -> list[tuple]:
    duplicate = _make_vector(rng, 32)
    overrides = {3: [0.0] * 32, 20: duplicate, 21: duplicate, 250: duplicate}
    return [
        (movie, overrides.get(movie) or _make_vector(rng, 32))
        for movie in range(-1, 310)
        if movie % 17 != 12
    ]


def _make_user_vectors(rng: random.Random) -> list[tuple]:
    users = [user for user in [-3, *range(66), 900] if user not in (11, 12, 13, 65)]
    return [(user, _make_vector(rng, 32)) for user in users] + [
        (11, None),
        (12, [0.0] * 32),
        (65, [0.0] * 32),
    ]


def _make_embeddings(rng: random.Random) -> list[tuple]:
    duplicate = _make_vector(rng, 64)
    vectors = (
        [_make_vector(rng, 64) for _ in range(30)] + [duplicate] * 15 + [[0.0] * 64]
    )
    vectors += [
        None,
        [],
        duplicate[:63],
        [*duplicate, 1.0],
        *([invalid, *duplicate[1:]] for invalid in (None, _NAN, _INFINITY)),
    ]
    rng.shuffle(vectors)
    return list(enumerate(vectors, start=-2))


def _make_model_weights(rng: random.Random) -> list[tuple]:
    return [
        (name, row, _make_vector(rng, dim))
        for name, (num_rows, dim) in TENSOR_SHAPES.items()
        for row in range(num_rows)
    ]


def _make_prediction_log(rng: random.Random) -> list[tuple]:
    def make_log_row(request: int, candidate: int, task: str, phase: str) -> tuple:
        task_type = {"watch_time": "regression", "rank": "other"}.get(task, "binary")
        prediction = rng.choice(
            [None, _NAN, 0.0, 1.0, 0.5, *[rng.random() for _ in range(25)]]
        )
        label = {"never": 0.0, "always": 1.0}.get(
            task, rng.choice([None, *[0.0, 1.0] * 15])
        )
        weight = 0.0 if task == "weightless" else rng.choice([None, 0.0, 0.25, 2.0])
        if task_type != "binary":
            prediction = prediction and prediction * 90 - 9
            label = label and label * 40
        return (
            request,
            candidate,
            task,
            task_type,
            phase,
            rng.randrange(3),
            request // 3 * 9 * 10**9,
            prediction,
            label,
            weight,
        )

    tasks = ["click", "never", "always", "weightless", "watch_time", "rank"]
    rows = [
        make_log_row(r, c, task, rng.choice(["train", "eval", "test"]))
        for r in range(-9, 20)
        for c in range(3)
        for task in tasks
    ]
    rows += [
        make_log_row(request, candidate, "click", "train")
        for request in range(20, 80)
        for candidate in range(50)
    ]
    rows += [make_log_row(80, candidate, "click", "eval") for candidate in range(1300)]
    return (
        rows
        + rng.choices(rows, k=50)
        + [(80, 5000, "click", "binary", "eval", 0, 0, 0.25, 1.0, 1.0)] * 400
    )


def make_accuracy_entry(*floats: float) -> str:
    return json.dumps({"data": struct.pack(f"<{len(floats)}f", *floats).hex()})


def make_metrics_line(
    endpoint: object = "a",
    time: object = 0,
    definitions: object = None,
    **values: object,
) -> str:
    if definitions is None:
        definitions = [
            {"Name": name, "Unit": "Milliseconds" if name.endswith("Ms") else "Count"}
            for name in values
        ]
    return json.dumps(
        {
            "EndpointName": endpoint,
            "_log": {"Timestamp": time, "Metrics": definitions},
            **values,
        }
    )


def _make_serving_lines(rng: random.Random) -> list[tuple]:
    def sample_item_ids(max_length: int) -> list[int]:
        return [rng.randint(-1, 330) for _ in range(rng.randint(0, max_length))]

    def sample_user_id() -> int:
        return rng.choice([SKEWED_USER_ID, rng.randint(-3, 70), rng.randint(-3, 70)])

    malformed_lines = [
        "",
        "  ",
        "\t",
        "plain text",
        "null",
        "5",
        "[1]",
        '[{"user_id": 1}]',
        '{"user_id": 1',
        "{'user_id': 1}",
    ]
    malformed_lines += [
        '{"user_id": 1} trailing',
        '{"user_id": 1}{"user_id": 2}',
        '{"user_id": 1},{"user_id": 2}',
    ]
    malformed_lines += [
        '{"user_id":1},null]} junk',
        '{"user_id":1},null],"x":[0',
        '{"user_id":1},null],"seal":0}',
    ]
    malformed_lines += [
        json.dumps({"user_id": invalid, "item_ids": [1]})
        for invalid in ("1", 1.0, True, 2**63, [1], "")
    ]
    malformed_lines += [
        json.dumps({"user_id": 1, "sequence": invalid, "item_ids": invalid})
        for invalid in ("1,2", [1, None], [1, "2"], [1.5], 3, {})
    ]

    requests = [
        {
            "user_id": sample_user_id(),
            "sequence": sample_item_ids(9),
            "top_k": rng.randint(0, 12),
        }
        for _ in range(12)
    ]
    requests += [{"user_id": sample_user_id()} for _ in range(30)] + [
        {"user_id": user} for user in (30, 31, 32, 33)
    ]
    requests += [
        {},
        {"user_id": None, "sequence": None, "top_k": None},
        {"sequence": list(range(1, 251)), "extra": {"a": []}},
    ]
    requests += [
        {"user_id": SKEWED_USER_ID, "sequence": []},
        {"sequence": [3]},
        {"sequence": [9999]},
        {"USER_ID": 1},
    ]
    requests += [{"sequence": [20], "top_k": k} for k in (-1, "3", 2.0, 400, 2**62)]

    results = [
        {"user_id": sample_user_id(), "item_ids": sample_item_ids(25)}
        for _ in range(90)
    ] + [{"user_id": SKEWED_USER_ID, "item_ids": [5, 5]}] * 30
    results += [{}, {"user_id": 3}, {"item_ids": [1]}, {"user_id": 4, "item_ids": []}]
    results += [
        {"user_id": 65, "item_ids": [9999] * hit_index + [30]}
        for hit_index in (0, 9, 10, 2499, 2500)
    ]

    metrics_lines = [
        make_metrics_line(
            rng.choice("aaA"),
            rng.randint(-3, 3) * 2_000_000,
            TotalLatencyMs=rng.choice([None, 7, rng.random()]),
            CacheHit=i % 2,
        )
        for i in range(150)
    ]
    metrics_lines += [
        make_metrics_line("lone", **{"odd.name's": 1e30}),
        make_metrics_line("bare"),
        make_metrics_line("a", 0, [], TotalLatencyMs="free"),
    ]
    metrics_lines += [
        make_metrics_line(TotalLatencyMs=invalid) for invalid in ("5", True, [1])
    ]
    metrics_lines += [make_metrics_line(invalid, CacheHit=1) for invalid in (None, 5)]
    metrics_lines += [
        make_metrics_line("a", invalid, CacheHit=1) for invalid in (None, "5", 5.0)
    ]
    for definitions in (
        "x",
        [None],
        ["x"],
        [{"Name": "x"}],
        [{"Name": 1, "Unit": "u"}],
        [{"Name": "x", "Unit": "u"}] * 2,
    ):
        metrics_lines.append(make_metrics_line("a", 0, definitions, x=1))

    accuracy_lines = [
        "[",
        make_accuracy_entry(0.9, 0.2, 0.2, 1, 0, 1, 1, 2, 0, 3) + ",",
        make_accuracy_entry(1, 0, 1, 1).upper().replace("DATA", "data"),
    ]
    accuracy_lines += [
        make_accuracy_entry(0),
        " " + make_accuracy_entry(0.5, 0.25, 0, 1, 1, 1, 2) + ", ",
        '{"data": "zz000000"}',
        '{"data": "000"}',
    ]
    accuracy_lines += [
        '{"data": 10000000}',
        '{"data": ""}',
        make_accuracy_entry(0) + ",,",
        " ] ",
    ]
    for floats in [
        (0.5, 1, 1, 2),
        (0.5, 1, 1),
        (1.5, 1, 1, 1),
        (0.5, 2, 1, 1),
        (0.5, 1, -1, 1),
        (_NAN, 1, 1, 1),
        (0, 1, _INFINITY, 1),
    ]:
        accuracy_lines.append(make_accuracy_entry(*floats))

    statuses = ["FINISHED", "finished", "FAILED", None]
    runs = [
        {
            "run_id": rng.choice(_EDGE_CASE_STRINGS),
            "experiment": rng.choice(_EDGE_CASE_STRINGS),
            "status": rng.choice(statuses),
            "start_time": rng.randint(-2, 2),
        }
        for _ in range(80)
    ]
    latest_run = {
        "run_id": "newest",
        "experiment": "e",
        "status": "FINISHED",
        "start_time": 9,
    }
    runs += [
        latest_run,
        {**latest_run, "run_id": 1},
        {**latest_run, "start_time": "99"},
        {**latest_run, "experiment": "f", "status": "RUNNING"},
    ]

    lines_by_folder = {
        "requests": [f" {json.dumps(request)}" for request in requests],
        "results": [json.dumps(result) for result in results],
        "metrics": metrics_lines,
        "accuracy": accuracy_lines,
        "runs": [json.dumps(run) for run in runs],
    }
    files = ["run-a/node/1.out", "run-a/2.out", "Run-a/\U0001f600.out", "Run-a/～.out"]
    return [
        (f"{folder}/{files[index % len(files)]}", index // len(files) + 1, folder, line)
        for folder, lines in lines_by_folder.items()
        for index, line in enumerate([*malformed_lines, *lines])
    ]


def _make_run_checkpoints(rng: random.Random) -> list[tuple]:
    checkpoint_keys = [(3, "newest"), (8, "newest"), (9, "never listed")]
    sizes = [math.prod(shape) for shape in saved_network.TENSOR_SHAPES.values()]
    return [
        (*key, *[_make_vector(rng, size) for size in sizes]) for key in checkpoint_keys
    ]


_TABLE_GENERATORS = {
    "ratings": _ratings,
    "user_profiles": _make_user_profiles,
    "movies": _make_movies,
    "book_reviews": _make_book_reviews,
    "watch_log": _make_watch_log,
    "period_lines": _make_period_lines,
    "sequence_records": _make_sequence_records,
    "movie_vectors": _make_movie_vectors,
    "user_vectors": _make_user_vectors,
    "embeddings": _make_embeddings,
    "model_weights": _make_model_weights,
    "prediction_log": _make_prediction_log,
    "serving_lines": _make_serving_lines,
    "run_checkpoints": _make_run_checkpoints,
}
FIXED_TABLES = ("movies", "movie_vectors", "model_weights")


def write_edge_case_tables(
    output_dir: Path, only: tuple[str, ...] = tuple(_TABLE_GENERATORS), files: int = 3
) -> None:
    """Write each table as a directory of Parquet part files. Tables not listed in ``only`` are written empty."""
    for name, generate_rows in _TABLE_GENERATORS.items():
        rng = random.Random(name)
        rows = generate_rows(rng) if name in only else []
        rng.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(files):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows[part::files]], schema
            )
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
