from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import left, lit

from seqrec.llm import exact_dedup, queries, queries_sql
from seqrec.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.corpora import (
    collect_multiset,
    run_corpus_sql,
    documents,
    make_edge_case_documents,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def inbox(tmp_path):
    (input_dir := tmp_path / "in box").mkdir()
    return input_dir


def write_input_batch(input_dir, name, texts_by_id):
    pq.write_table(
        pa.table({"doc_id": list(texts_by_id), "text": list(texts_by_id.values())}),
        input_dir / f"{name}.parquet",
    )


def test_state_and_keep_ids_persist_across_restarts(spark, inbox, output):
    assert (
        ExactDeduplicator(spark, str(inbox), output).catch_up().decisions().count() == 0
    )
    write_input_batch(inbox, "first", {7: "a b", 5: "a\t\n b", 6: " a b", 8: None})
    ExactDeduplicator(spark, str(inbox), output).catch_up()
    write_input_batch(inbox, "second", {1: "a  b", 2: "", 3: "A b"})
    decisions_df = (
        ExactDeduplicator(spark, str(inbox), output).catch_up().catch_up().decisions()
    )
    assert collect_sorted_rows(decisions_df, *RESULT_COLUMNS) == [
        (1, 5, 3, False),
        (2, 8, 2, False),
        (3, 3, 1, True),
        (5, 5, 3, True),
        (6, 6, 1, True),
        (7, 5, 3, False),
        (8, 8, 2, True),
    ]


@pytest.mark.parametrize("listed_files", [exact_dedup.MAX_LISTED_FILES, 1])
def test_hash_collisions_do_not_drop_distinct_texts(
    spark, inbox, output, monkeypatch, listed_files
):
    monkeypatch.setattr(exact_dedup, "MAX_LISTED_FILES", listed_files)
    deduplicator = ExactDeduplicator(
        spark, str(inbox), output, digest=lambda text: left(text, lit(1)).cast("binary")
    )
    write_input_batch(inbox, "first", {1: "ab", 2: "ac", 3: "ab", 4: "ac"})
    deduplicator.catch_up()
    write_input_batch(inbox, "second", {0: "ac", 5: "ad"})
    assert collect_sorted_rows(
        deduplicator.catch_up().decisions(), *RESULT_COLUMNS
    ) == [
        (0, 2, 3, False),
        (1, 1, 2, True),
        (2, 2, 3, True),
        (3, 1, 2, False),
        (4, 2, 3, False),
        (5, 5, 1, True),
    ]


def test_batch_retry_is_idempotent_after_failure_before_commit(spark, inbox, output):
    class FailingDeduplicator(ExactDeduplicator):
        def _log_decisions(self, update, batch):
            super()._log_decisions(update, batch)
            raise OSError("lost before the commit")

    write_input_batch(inbox, "first", {1: "a", 2: "a"})
    with pytest.raises(StreamingQueryException):
        FailingDeduplicator(spark, str(inbox), output).catch_up()
    write_input_batch(inbox, "second", {0: "a"})
    decisions_df = ExactDeduplicator(spark, str(inbox), output).catch_up().decisions()
    assert collect_sorted_rows(decisions_df, *RESULT_COLUMNS) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
    ]


def test_digest_match_raises_when_retained_text_is_missing(spark, inbox, output):
    deduplicator = ExactDeduplicator(spark, str(inbox), output)
    write_input_batch(inbox, "first", {1: "a", 2: "b"})
    deduplicator.catch_up()
    write_input_batch(inbox, "first", {1: "a"})
    write_input_batch(inbox, "second", {3: "b"})
    with pytest.raises(StreamingQueryException, match="can't be confirmed"):
        deduplicator.catch_up()


def test_deduplicates_edge_cases_and_large_group(either_spark):
    df = documents(
        either_spark,
        make_edge_case_documents() + [(i, "the same") for i in range(300, 100, -1)],
    )
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (i,) for i in (-(2**63), 101, 900, 902, 903, 904, 905, 906, 906)
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_sql(spark, medium_dir):
    expected = run_corpus_sql(queries_sql.EXACT_DUPLICATE_GROUPS, medium_dir)
    assert_same_table(queries.exact_dedup(spark, medium_dir).toArrow(), expected)
