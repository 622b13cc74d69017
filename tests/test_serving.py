"""Test the batch serving jobs and the CLI. All input lines are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import lit

from seqrec.cli import main
from seqrec.functions.decoding import format_list
from seqrec.jobs.encoding import get_latest_finished_run_id
from seqrec.jobs.serving import (
    serve_requests,
    get_recommendation_table,
    get_rejected_results_table,
    sink_recommendations_upsert,
    summarize_runs,
)
from seqrec.plans.serving_sql import WRITE_BACK_RECOMMENDATIONS
from seqrec.runtime import create_local_df
from seqrec.sources.files import read_lines
from seqrec.sources.records import fetch_records
from seqrec.sources.serving_lines import parse_runs
from seqrec.sources.tables import SCHEMAS, read_serving_lines, table_path
from tests.comparison import assert_matches_sql, collect_sorted_rows

LINE_SCHEMA = "path string, line_no bigint, line string"


def read_json_lines(directory: str) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(Path(directory).rglob("part-*.json"))
        for line in file.read_text().splitlines()
    ]


def test_result_upserts_are_incremental_and_idempotent(spark, odd_dir, output):
    lines_df = read_serving_lines(spark, odd_dir, "results")
    for batch_df in (
        lines_df.filter("path < 'results/r'"),
        lines_df.filter("path >= 'results/r'"),
        lines_df.limit(0),
    ):
        result_df = sink_recommendations_upsert(batch_df, output)
    rejected_df = get_rejected_results_table(spark, output).read()
    for df in (result_df, sink_recommendations_upsert(lines_df, output)):
        assert_matches_sql(
            df.withColumn("item_ids", format_list("item_ids")),
            WRITE_BACK_RECOMMENDATIONS,
            odd_dir,
        )
    assert (
        rejected_df.count()
        == get_rejected_results_table(spark, output).read().count()
        == 28
    )


def test_result_files_are_read_recursively(spark, tmp_path, output):
    (tmp_path / "results" / "b").mkdir(parents=True)
    (tmp_path / "results" / "a.out").write_text(
        '{"user_id": 1, "item_ids": [5]}\n{"user_id": 2, "item_ids": [6]}\n'
    )
    (tmp_path / "results" / "b" / "c.out").write_text(
        '\n{"user_id": 1, "item_ids": []}\n{"user_id": 2, "ite\n'
    )
    result_df = sink_recommendations_upsert(
        read_lines(spark, str(tmp_path / "results")), output
    )
    assert collect_sorted_rows(result_df, "user_id", "item_ids", "line_no") == [
        (1, [], 2),
        (2, [6], 2),
    ]
    assert collect_sorted_rows(
        get_rejected_results_table(spark, output).read(), "line_no", "line"
    ) == [(3, '{"user_id": 2, "ite')]


def test_serve_requests_accepts_custom_encoder(spark, output):
    items_df = create_local_df(
        spark,
        [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])],
        "item_id bigint, vector array<float>",
    )
    lines_df = create_local_df(
        spark,
        [("a", 1, '{"user_id": 9, "sequence": [1], "top_k": 1}'), ("a", 2, "junk")],
        LINE_SCHEMA,
    )

    def encode_constant_vector(df, keys):
        return df.withColumn("vector", lit([0.0, 1.0]))

    for encoder, expected_item_id in [(None, 2), (encode_constant_vector, 3)]:
        responses_df, run = serve_requests(
            lines_df,
            create_local_df(spark, [], SCHEMAS["sequence_records"]),
            items_df,
            output,
            encoder,
        )
        assert collect_sorted_rows(responses_df, "status", "item_ids") == [
            ("malformed", None),
            ("ok", [expected_item_id]),
        ]
        assert read_json_lines(f"{run.path}/results") == [
            {"user_id": 9, "item_ids": [expected_item_id]}
        ]


def test_avg_recommendations_rounds_half_even_to_one_decimal(spark, output):
    lines = [
        (f"results/{total}/f", n, json.dumps({"item_ids": [1] * (n < total)}))
        for total in (1, 3, 7)
        for n in range(20)
    ]
    _, run = summarize_runs(create_local_df(spark, lines, LINE_SCHEMA), output)
    means = {
        summary["run"]: summary["avg_recommendations"]
        for summary in read_json_lines(f"{run.path}/summaries")
    }
    assert means == {"1": 0.0, "3": 0.2, "7": 0.4}


def test_rejects_unknown_sources_and_unfinished_experiments(spark, odd_dir):
    with pytest.raises(ValueError, match="Unknown source scheme"):
        fetch_records(spark, "carrier-pigeon://loft")
    with pytest.raises(LookupError, match="No finished run in experiment 'f'"):
        get_latest_finished_run_id(
            parse_runs(read_serving_lines(spark, odd_dir, "runs")), "f"
        )


def test_jdbc_read_is_partitioned_by_record_id(spark, monkeypatch):
    jdbc_calls = []

    def fake_jdbc(_, url, table, *partitioning):
        jdbc_calls.append((url, table, *partitioning[:3]))
        if partitioning:
            return create_local_df(
                spark,
                [(3, 1, "5", "4.5", "0", 1.0)],
                SCHEMAS["sequence_records"].upper(),
            )
        return create_local_df(spark, [(3, 90)], "low bigint, high bigint")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    assert (
        fetch_records(spark, "jdbc:example://host/db#histories").first()[
            "sequence_ratings"
        ]
        == "4.5"
    )
    assert jdbc_calls[-1] == ("jdbc:example://host/db", "histories", "record_id", 3, 91)


def test_recommend_command_is_idempotent(spark, odd_dir, tmp_path, output, capsys):
    records = [
        {
            "record_id": user,
            "user_id": user,
            "sequence_item_ids": "1,2",
            "sequence_ratings": "1,1",
            "sequence_timestamps": "1,2",
            "event_time": 1,
        }
        for user in range(9)
    ]
    (tmp_path / "records.json").write_text("\n".join(map(json.dumps, records)))
    command = [
        "recommend",
        f"--source=json://{tmp_path}/records.json",
        f"--vectors={table_path(odd_dir, 'movie_vectors')}",
    ]
    results = []
    for _ in range(2):
        main(
            [
                *command,
                f"--target={output}",
                "--top-k=3",
                "--user-limit=5",
                "--splits=2",
            ]
        )
        report = json.loads(capsys.readouterr().out)
        results.append(
            collect_sorted_rows(
                get_recommendation_table(spark, output).read(), "user_id", "item_ids"
            )
        )
    assert results[0] == results[1] and [
        (user, len(items)) for user, items in results[0]
    ] == [(user, 3) for user in range(5)]
    assert (
        report["requests"]["files"] == 2
        and len(read_json_lines(f"{report['path']}/results")) == 5
    )
    summary = json.loads(Path(report["path"], "summary.json").read_text())
    assert (
        summary["total_users"],
        summary["avg_recommendations"],
        len(summary["sample_results"]),
    ) == (5, 3.0, 3)


def test_cli_lists_and_runs_queries(spark, odd_dir, output, capsys):
    main(["list"])
    assert "global_auc: The exact weighted area" in capsys.readouterr().out
    main(["query", "regression_errors", odd_dir, "--output", output])
    assert spark.read.parquet(output).count() == 3
    with pytest.raises(SystemExit):
        main(["prepare", "no-such-data", odd_dir, output])
