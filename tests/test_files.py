"""Tests for reading raw datasets in their native formats and for lossless sequence file round trips.

All file contents are synthetic, including the corrupt lines.
"""

from __future__ import annotations

import csv
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from seqrec.functions.actions import ACTION_FLAGS
from seqrec.jobs.datasets import (
    load_expanded_samples,
    load_interactions,
    prepare_dataset,
)
from seqrec.jobs.preparation import (
    sharded_evaluation_rows,
    sharded_ranking_samples,
    write_training_rows,
)
from seqrec.operators.dictionaries import WATCH_USER_FEATURES
from seqrec.operators.samples import leave_last_out, sequence_training_rows
from seqrec.operators.sequences import RATINGS, sequence_entries, sequence_segments
from seqrec.runtime import create_local_df
from seqrec.sources.files import read_lines
from seqrec.sources.request_files import scan_request_jsonl, sink_request_jsonl
from seqrec.sources.sequence_files import (
    scan_sequence_csv,
    scan_sharded_sequences,
    sink_sequence_csv,
    sink_sharded_sequences,
)
from seqrec.sources.versions import VersionedFolder
from tests.comparison import collect_sorted_rows


def write_lines(path: Path, *lines: str, encoding: str = "utf-8") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding)


def read_csv_records(directory: str) -> list[dict]:
    records = [
        record
        for file in Path(directory).glob("*.csv")
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    return sorted(records, key=lambda record: int(record["user_id"]))


def test_reads_colon_delimited_files_with_latin1_catalog(spark, tmp_path, output):
    write_lines(
        tmp_path / "ratings.dat",
        "1::20::4::9",
        "1::10::3.5::5",
        "2::10::5::1",
        "2::junk::5::1",
    )
    write_lines(tmp_path / "users.dat", "1::M::25::4::02139", "3::F::25::4::9")
    write_lines(
        tmp_path / "movies.dat", '10::"Café", Le (1999)::a|b', encoding="iso-8859-1"
    )
    entries, run = prepare_dataset(
        spark, "ml-1m", str(tmp_path), output, expected_items=2
    )

    assert collect_sorted_rows(entries) == [
        (1, 0, 10, 3.5, 5, "train", 1, 0, 0, 0),
        (1, 1, 20, 4.0, 9, "train", 1, 0, 0, 0),
        (2, 0, 10, 5.0, 1, "test", None, None, None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{run.path}/movies"), "cleaned_title", "year"
    ) == [('"Café", Le', "1999")]
    assert [
        record["sequence_item_ids"]
        for record in read_csv_records(f"{run.path}/sequences/subset=train")
    ] == ["10,20"]
    assert [
        record["user_id"]
        for record in read_csv_records(f"{run.path}/sequences/subset=test")
    ] == ["2"]
    assert [
        run.report[name]
        for name in ("dropped_rows", "min_length", "mean_length", "max_length")
    ] == [1, 1, 1.5, 2]


def test_rerun_replaces_output_unless_validation_fails(spark, tmp_path, output):
    write_lines(
        tmp_path / "movies.csv", "movieId,title,genres", '10,"A, ""B"" (2000)",a'
    )
    for movie_id in (10, 11):
        write_lines(
            tmp_path / "ratings.csv",
            "userId,movieId,rating,timestamp",
            f"1,{movie_id},0.5,3",
        )
        _, run = prepare_dataset(
            spark, "ml-20m", str(tmp_path), output, expected_items=None
        )
    with pytest.raises(ValueError, match="Expected 26744 distinct items, found 1"):
        prepare_dataset(spark, "ml-20m", str(tmp_path), output)
    assert VersionedFolder(spark, output).current() == run
    assert [
        record["sequence_item_ids"]
        for record in read_csv_records(f"{run.path}/sequences/subset=all")
    ] == ["11"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{run.path}/movies"), "cleaned_title"
    ) == [('A, "B"',)]


def test_rejects_unknown_dataset(spark, output):
    with pytest.raises(ValueError, match="Unknown data set"):
        prepare_dataset(spark, "ml-0", "nowhere", output)


def test_review_ids_are_read_as_strings(spark, tmp_path, output):
    lines = [
        f"{user_id},0042,5.0,{day}" for user_id in ("007", "7") for day in range(5)
    ]
    write_lines(tmp_path / "ratings_Books.csv", *lines, "7,42,1.0,9")
    sequences, run = prepare_dataset(
        spark, "amzn-books", str(tmp_path), output, expected_items=1
    )
    assert collect_sorted_rows(sequences, "user_id", "source_user_id", "item_ids") == [
        (0, "007", [0] * 5),
        (1, "7", [0] * 5),
    ]
    assert [
        (run.report[stage]["interactions"], run.report[stage]["items"])
        for stage in ("before", "after")
    ] == [(11, 2), (10, 1)]
    assert [
        record["sequence_timestamps"]
        for record in read_csv_records(f"{run.path}/sequences")
    ] == ["0,1,2,3,4"] * 2


def test_watch_logs_preserve_file_and_line_order(spark, tmp_path, output):
    header = ",".join(
        [
            "video_id",
            "unused",
            "user_id",
            "time_ms",
            *ACTION_FLAGS,
            "play_time_ms",
            "duration_ms",
        ]
    )
    first_log, second_log = (
        tmp_path / f"log_standard_{period}_1k.csv"
        for period in ("4_08_to_4_21", "4_22_to_5_08")
    )
    write_lines(
        first_log,
        header,
        "9,x,1,30,1,0,0,0,0,0,0,2,5,6",
        "8,x,2,1,0,0,0,0,0,0,0,0,5,6",
        "7,x,1,20,0,1,0,0,0,0,0,0,,6",
    )
    write_lines(second_log, header, "3,x,1,10,0,0,0,0,0,0,0,0,5,6")
    write_lines(
        tmp_path / "user_features_1k.csv",
        ",".join(["user_id", *WATCH_USER_FEATURES]),
        "2,z,z,z,z,z",
        '1,a,z,"(0,1]",,z',
    )
    sequences, run = prepare_dataset(spark, "kuairand-1k", str(tmp_path), output)
    assert collect_sorted_rows(sequences) == [
        (
            1,
            [9, 7, 3],
            [30, 20, 10],
            [129, 2, 0],
            [5, None, 5],
            [6, 6, 6],
            2,
            1,
            2,
            2,
            1,
        )
    ]
    assert [
        json.loads(record["play_time_ms"])
        for record in read_csv_records(f"{run.path}/sequences")
    ] == [[5, None, 5]]


def test_merges_user_interactions_across_npz_files(spark, tmp_path, output):
    for name, pairs in {"a": [[1, 9], [5, 2]], "b": [[1, 3]], "empty": []}.items():
        np.savez(tmp_path / f"{name}.npz", np.array(pairs, np.int32).reshape(-1, 2))
    sequences, run = prepare_dataset(spark, "ml-1b", str(tmp_path), output)
    assert collect_sorted_rows(sequences) == [
        (1, [3, 9], [1, 1], [3, 9], "train"),
        (5, [2], [5], [2], "test"),
    ]
    assert [
        len(read_csv_records(f"{run.path}/sequences/subset={name}"))
        for name in ("all", "train", "test")
    ] == [2, 1, 1]


def test_training_rows_preserve_sequence_file_order(spark, tmp_path, output):
    header = "index,user_id,sequence_item_ids,sequence_ratings,sequence_timestamps"
    write_lines(
        tmp_path / "s.csv",
        header,
        '0,1,"[9, 0, 4]","1,2.5,3","5,5,5"',
        '1,2,"1,2",1,"1,2"',
        "2,3,x,1,1",
        "3,4,8,1,1",
    )
    scan_result = scan_sequence_csv(spark, str(tmp_path / "s.csv"))
    assert collect_sorted_rows(scan_result.rejected, "user_id", "reason") == [
        (2, "uneven_lists"),
        (3, "unreadable_list"),
    ]

    training_df, run = write_training_rows(
        sequence_entries(scan_result.accepted, RATINGS),
        output,
        length=3,
        newest_first=True,
        id_shift=1,
    )
    assert collect_sorted_rows(
        training_df, "user_id", "split", "history_ids", "history_ratings", "target_id"
    ) == [
        (1, "eval", [1, 10, 0], [2, 1, 0], 5),
        (1, "train", [10, 0, 0], [1, 0, 0], 1),
        (4, "eval", [0, 0, 0], [0, 0, 0], 9),
    ]
    assert spark.read.parquet(f"{run.path}/split=train").count() == 1


def test_line_numbers_are_correct_across_splits_and_directories(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    write_lines(tmp_path / "a" / "deep" / "long.txt", *map(str, range(1, 1001)))
    write_lines(tmp_path / "short.txt", "1", "", "3")
    lines = read_lines(session, str(tmp_path)).collect()
    assert len(lines) == 1003 and all(
        line in (str(line_no), "") for _, line_no, line in lines
    )


def test_sharded_sequences_round_trip_with_global_index(large_spark, output):
    records = [(user % 2 * 2, user, [user, user + 1], [1.0, 2e7]) for user in range(40)]
    sequences = create_local_df(
        large_spark,
        records,
        "shard int, user_id bigint, item_ids array<bigint>, ratings array<double>",
    )
    assert sink_sharded_sequences(sequences, output, shards=3) == [20, 0, 20]
    actual = collect_sorted_rows(
        scan_sharded_sequences(large_spark, output),
        "row_index",
        "local_row",
        *sequences.columns,
    )
    assert actual == [
        (index, index % 20, *record) for index, record in enumerate(sorted(records))
    ]
    first_row = (
        sharded_evaluation_rows(large_spark, output, length=2)
        .orderBy("row_index")
        .first()
    )
    assert (first_row["history_ids"], first_row["target_id"]) == ([1, 0], 2)
    samples = sharded_ranking_samples(large_spark, output, candidates=1)
    assert collect_sorted_rows(samples, "history_ids", "candidate_ids") == [
        ([user], [user + 1]) for user in range(40)
    ]

    for shape, message in (("16x32", "lists 3"), ("3x3", "Unknown data set")):
        with pytest.raises(ValueError, match=message):
            load_expanded_samples(large_spark, shape, output)

    write_lines(Path(output) / "shards" / "shard=2" / "stray.csv", "99,1,1.0")
    with pytest.raises(ValueError, match=r"2: \(20, 21\)"):
        scan_sharded_sequences(large_spark, output)


def test_writes_one_file_per_request_chunk_by_default(spark, tmp_path, output):
    sequences = spark.range(30).select(
        col("id").alias("user_id"), array("id").alias("item_ids")
    )
    assert (
        sink_request_jsonl(sequences, str(tmp_path / "plain"), top_k=5, splits=4)[
            "files"
        ]
        == 4
    )
    report = sink_request_jsonl(
        sequences, output, top_k=5, splits=2, user_limit=13, file_lines=3
    )
    files = list(Path(output).rglob("*.json"))
    assert report == {
        "records": 13,
        "files": 5,
        "bytes": sum(file.stat().st_size for file in files),
    }
    assert collect_sorted_rows(scan_request_jsonl(spark, output)) == [
        (user, [user], 5, user // 7, user % 7 + 1) for user in range(13)
    ]


def test_loads_expanded_dataset_by_name(spark, tmp_path, output):
    record = (19, 5, list(range(12)), [0.5, 4.5] * 6)
    schema = "shard int, user_id bigint, item_ids array<bigint>, ratings array<double>"
    sink_sharded_sequences(
        create_local_df(spark, [record, (0, 6, [1], [1.0])], schema),
        str(tmp_path / "in"),
        shards=20,
    )
    samples, _ = prepare_dataset(spark, "ml-18b", str(tmp_path / "in"), output)
    assert collect_sorted_rows(samples) == [
        (
            5,
            19,
            [0, 1],
            [0, 4],
            [1, 1],
            [0, 8],
            list(range(2, 12)),
            [0, 4] * 5,
            [0, 1] * 5,
            1,
        )
    ]


def test_raw_files_load_into_one_table(spark, tmp_path):
    header = ",".join(
        ["user_id", "video_id", "time_ms", *ACTION_FLAGS, "play_time_ms", "duration_ms"]
    )
    write_lines(tmp_path / "z" / "1.csv", header, "1,9,30,1,0,0,0,0,0,0,2,,")
    write_lines(tmp_path / "z" / "2.csv", header, "1,8,20,0,0,0,0,0,0,0,0,,")
    write_lines(tmp_path / "a.csv", header, "1,7,10,0,1,0,0,0,0,0,0,,")
    write_lines(tmp_path / "r.dat", "1::2::::5")
    write_lines(tmp_path / "b.csv", ' 07,"é,""x",4.0,', ",b,,1")
    sources = {
        "watch": ["z", "a.csv"],
        "ratings_colons": ["r.dat"],
        "reviews": ["b.csv"],
    }
    assert collect_sorted_rows(
        load_interactions(
            spark, {k: [str(tmp_path / name) for name in v] for k, v in sources.items()}
        )
    ) == [
        ("ratings_colons", "1", "2", None, 5, None, None),
        ("reviews", None, "b", None, 1, None, None),
        ("reviews", " 07", 'é,"x', 4.0, None, None, None),
        ("watch", "1", "7", None, 10, 2, 2),
        ("watch", "1", "8", None, 20, 1, 0),
        ("watch", "1", "9", None, 30, 0, 129),
    ]
    with pytest.raises(ValueError, match="Unknown data set"):
        load_interactions(spark, {"tweets": []})


def test_sequence_file_user_order_depends_only_on_seed(spark, large_spark, tmp_path):
    def write_and_read_user_ids(session, num_partitions: int, seed: int) -> list[int]:
        output_dir = tmp_path / f"{num_partitions}-{seed}"
        sequences = session.range(0, 300, 1, num_partitions).selectExpr(
            "id AS user_id", "array(id) AS item_ids"
        )
        sink_sequence_csv(sequences, str(output_dir), seed)
        files = sorted(output_dir.glob("*.csv"))
        return [
            int(record["user_id"])
            for file in files
            for record in csv.DictReader(file.read_text().splitlines())
        ]

    user_ids = write_and_read_user_ids(spark, 1, seed=1)
    assert (
        user_ids
        == write_and_read_user_ids(large_spark, 7, seed=1)
        != write_and_read_user_ids(spark, 1, seed=2)
    )
    assert (
        sorted(user_ids) == list(range(300))
        and abs(np.corrcoef(user_ids, range(300))[0, 1]) < 0.2
    )


def test_user_with_multiple_segments_gets_one_target(either_spark, output):
    columns = "7L AS user_id", "id AS movie_id", "4D AS rating", "id AS unix_timestamp"
    ratings = either_spark.range(60_001).selectExpr(*columns)
    sink_sequence_csv(sequence_segments(ratings, RATINGS).drop("length"), output)
    segments = scan_sequence_csv(either_spark, output).accepted
    assert segments.count() == 4
    for holdout_size in (0, 2):
        df = sequence_training_rows(leave_last_out(segments, holdout_size), length=2)
        target = 60_000 - holdout_size
        assert collect_sorted_rows(df, "user_id", "history_ids", "target_id") == [
            (7, [target - 2, target - 1], target)
        ]
