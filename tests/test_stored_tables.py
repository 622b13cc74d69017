"""Versioned folders, keyed tables and feature groups stay consistent across reruns and failures."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, replace

from seqrec.jobs.features import (
    MOVIE_FEATURES,
    ingest_movies,
    ingest_user_records,
    get_rejected_records_table,
)
from seqrec.plans.features_sql import INGEST_USER_FEATURES
from seqrec.runtime import create_local_df
from seqrec.sources import feature_group, keyed_table
from seqrec.sources.feature_group import FeatureGroup
from seqrec.sources.keyed_table import KeyedTable
from seqrec.sources.tables import SCHEMAS, read_table
from seqrec.sources.versions import VersionedFolder
from tests.comparison import assert_matches_sql, collect_sorted_rows


class SimulatedFailure(Exception):
    pass


def test_only_successful_run_becomes_current_version(spark, output):
    folder = VersionedFolder(spark, output)
    with pytest.raises(FileNotFoundError):
        folder.current()
    for run_number in range(1, 11):
        with pytest.raises(SimulatedFailure), folder.new_version():
            raise SimulatedFailure
        assert folder.latest_number() == run_number - 1
        with folder.new_version() as version:
            version.report["run"] = run_number
        assert folder.current() == version


def test_concurrent_writers_cannot_commit_same_version(spark, output):
    with pytest.raises(FileExistsError), VersionedFolder(spark, output).new_version():
        with VersionedFolder(spark, output).new_version() as committed_version:
            pass
    assert VersionedFolder(spark, output).current() == committed_version


def test_upserts_keep_latest_values_across_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    table = KeyedTable(spark, output, "key int, value int", ["key"])
    expected = {}
    assert table.read().isEmpty()
    for batch_id, keys in enumerate([range(500), [1, 2], [], [2, 600], [1]]):
        expected |= dict.fromkeys(keys, batch_id)
        table.upsert(
            create_local_df(spark, dict.fromkeys(keys, batch_id).items(), table.schema),
            batch_id,
        )
    table.upsert(create_local_df(spark, [(1, -1)], table.schema), batch_id=4)
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2
    table.compact()
    assert collect_sorted_rows(
        spark.read.parquet(VersionedFolder(spark, output).current().path)
    ) == sorted(expected.items())


def test_ingestion_handles_overlapping_out_of_order_and_failed_loads(
    spark, odd_dir, output, monkeypatch
):
    class FailingTable(KeyedTable):
        def upsert(self, *_):
            raise SimulatedFailure

    records_df = read_table(spark, odd_dir, "sequence_records")
    ingest_user_records(records_df.filter("record_id > 120"), output)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(feature_group, "KeyedTable", FailingTable)
        ingest_user_records(records_df.filter("record_id < 50"), output)
    group = ingest_user_records(
        records_df.filter("record_id < 150").union(records_df.filter("record_id < 60")),
        output,
    )

    assert_matches_sql(group.current(), INGEST_USER_FEATURES, odd_dir)
    rejected_df = get_rejected_records_table(spark, output).read()
    assert sorted(
        collect_sorted_rows(group.history(), "record_id")
        + collect_sorted_rows(rejected_df, "record_id")
    ) == collect_sorted_rows(records_df, "record_id")
    reasons = {reason for (reason,) in collect_sorted_rows(rejected_df, "reason")}
    assert reasons == {
        "missing_value",
        "bad_event_time",
        "unreadable_list",
        "uneven_lists",
    }
    with pytest.raises(ValueError, match="another definition"):
        FeatureGroup(spark, output, MOVIE_FEATURES)


def test_catalog_reload_replaces_current_rows(spark, output):
    movies_df = create_local_df(
        spark, [(1, "Old (1990)", "a"), (2, None, None)], SCHEMAS["movies"]
    )
    ingest_movies(movies_df, output, event_time=5.0)
    group = ingest_movies(
        movies_df.withColumn("title", replace("title", lit("Old"), lit("New"))), output
    )
    current = collect_sorted_rows(group.current())
    assert [row[:5] for row in current] == [
        (1, "New (1990)", "a", "1990", "New"),
        (2, None, None, None, None),
    ]
    assert current[0][5] == current[1][5] > 5 and group.history().count() == 4
