"""Each stream resumes from its checkpoint without data loss or duplicates, even if its last batch is replayed."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seqrec.jobs.features import get_rejected_records_table
from seqrec.plans import streams_sql
from seqrec.sources.records import validate_records
from seqrec.sources.tables import read_serving_lines, read_table
from seqrec.streaming import histories, monitoring
from seqrec.streaming.replay import read_file_stream, replay_table
from tests.comparison import assert_matches_sql, collect_sorted_rows


def run_with_restart(job, first_df, second_df, base_dir: Path):
    """Process two batches, restarting in between from a copy of the job directory without its last commit."""
    input_dir = str(base_dir / "inbox")
    first_df.write.parquet(input_dir)
    stream_df = read_file_stream(first_df.sparkSession, input_dir, first_df.schema)
    job(stream_df, str(base_dir / "stopped")).query.awaitTermination()

    def ignore_checkpoint_commits(directory: str, names: list[str]) -> list[str]:
        return names if directory.endswith("checkpoint/commits") else []

    shutil.copytree(
        base_dir / "stopped", base_dir / "resumed", ignore=ignore_checkpoint_commits
    )
    second_df.write.mode("append").parquet(input_dir)
    resumed_job = job(stream_df, str(base_dir / "resumed"))
    result_df = resumed_job.finish()
    assert [progress.batchId for progress in resumed_job.query.recentProgress] == [0, 1]
    return result_df


def split_early_late(df):
    is_early = F.hash(*df.columns) % 2 == 0
    return df.filter(is_early), df.filter(~is_early)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (histories.recent_ratings_stream, "ratings", streams_sql.STREAM_USER_HISTORIES),
        (
            monitoring.period_activity_stream,
            "watch_log",
            streams_sql.STREAM_DAILY_ACTIVE_USERS,
        ),
        (
            monitoring.streaming_metrics,
            "prediction_log",
            streams_sql.STREAM_PREDICTION_METRICS,
        ),
    ],
    ids=["histories", "activity", "metrics"],
)
def test_stream_resumes_with_late_data(spark, odd_dir, tmp_path, job, table, sql):
    assert_matches_sql(
        run_with_restart(
            job, *split_early_late(read_table(spark, odd_dir, table)), tmp_path
        ),
        sql,
        odd_dir,
    )


def test_endpoint_health_stream_resumes(spark, odd_dir, tmp_path):
    result_df = run_with_restart(
        monitoring.endpoint_health_stream,
        *split_early_late(read_serving_lines(spark, odd_dir, "metrics")),
        tmp_path,
    )
    assert_matches_sql(result_df, streams_sql.STREAM_ENDPOINT_HEALTH, odd_dir)


def test_feature_upserts_resume_without_duplicating_rejected_records(
    spark, odd_dir, tmp_path
):
    records_df = read_table(spark, odd_dir, "sequence_records")
    result_df = run_with_restart(
        histories.feature_upsert_stream, *split_early_late(records_df), tmp_path
    )
    assert_matches_sql(
        result_df.select("user_id", "record_id", *records_df.columns[2:]),
        streams_sql.STREAM_FEATURE_UPSERTS,
        odd_dir,
    )
    rejected_df = get_rejected_records_table(spark, str(tmp_path / "resumed")).read()
    assert collect_sorted_rows(
        rejected_df, "record_id", "reason"
    ) == collect_sorted_rows(
        validate_records(records_df).rejected, "record_id", "reason"
    )


def test_single_file_is_replayed_in_multiple_batches(spark, tmp_path):
    spark.range(30).coalesce(1).write.parquet(str(tmp_path / "table"))
    writer = (
        replay_table(spark, str(tmp_path / "table"), "id bigint")
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [10, 10, 10]
