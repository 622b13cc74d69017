import re
import threading
from collections import Counter

import pytest

import corpus_pipeline
from seqrec import runtime
from seqrec.llm import queries
from seqrec.llm.__main__ import main
from seqrec.llm.corpus import SCHEMAS, read_corpus_table
from seqrec.runtime import create_local_df, materialize
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    brute_force_components,
    documents,
    make_edge_case_documents,
    split_words,
    token_ids,
)


def collect_stage_results(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        yield docs_df.collect()


def assert_documents_fully_packed(segments, mixed):
    packed_token_counts = Counter()
    expected_token_counts = Counter()
    for segment in segments:
        packed_token_counts[segment.doc_id] += segment.length
    for row in mixed:
        expected_token_counts[row.doc_id] += len(
            token_ids("byte_bpe_50k.json", row.text, 0)
        )
    assert packed_token_counts == expected_token_counts


def test_each_stage_processes_full_output_of_previous_stage(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    filtered, exact_deduped, near_deduped, mixed, segments = collect_stage_results(
        spark, docs_df, medium_dir
    )
    assert (
        set(mixed)
        <= set(near_deduped)
        < set(exact_deduped)
        < set(filtered)
        < set(docs_df.collect())
    )

    accepted = (
        queries.quality_scores(spark, medium_dir).where("predicted = 1").collect()
    )
    assert sorted(row.doc_id for row in filtered) == sorted(
        row.doc_id for row in accepted
    )
    first_row_by_text = {
        re.sub(r"[\x20\x09-\x0d]+", " ", row.text): row
        for row in sorted(filtered, reverse=True)
    }
    assert sorted(exact_deduped) == sorted(first_row_by_text.values())
    component_ids = {
        component
        for _, _, component in brute_force_components(
            [row[:2] for row in exact_deduped]
        )
    }
    assert sorted(row.doc_id for row in near_deduped) == sorted(component_ids)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.03)
        and max(Counter(mixed).values()) == 2
    )
    assert_documents_fully_packed(segments, mixed)


def test_all_stages_handle_edge_cases_and_extra_columns(spark, output):
    create_local_df(spark, [], SCHEMAS["labels"]).write.parquet(
        f"{output}/labels.parquet"
    )
    docs_df = documents(
        spark,
        [(*row, None, None, None) for row in make_edge_case_documents()],
        SCHEMAS["documents"],
    )
    filtered, exact_deduped, near_deduped, mixed, segments = collect_stage_results(
        spark, docs_df, output
    )
    assert [len(rows) for rows in (filtered, exact_deduped, near_deduped)] == [13, 8, 7]
    assert list(mixed[0].asDict()) == docs_df.columns
    assert_documents_fully_packed(segments, mixed)


def test_empty_tables_produce_no_sequences(spark, output):
    for name in ("documents", "labels"):
        create_local_df(spark, [], SCHEMAS[name]).write.parquet(
            f"{output}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, output).count() == 0


def test_cli_runs_query(spark, small_dir, output):
    main(["url_filter", small_dir, "--output", output])
    assert (
        spark.read.parquet(output).count()
        == read_corpus_table(spark, small_dir, "pages").count()
    )


@pytest.mark.parametrize(
    "query", [queries.license_scan, queries.url_filter, queries.source_mix]
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, small_dir, monkeypatch, query
):
    plans, original_store = [], runtime.store

    def store_spy(df, *args):
        if threading.current_thread() is threading.main_thread():
            plans.append(get_physical_plan(df))
        return original_store(df, *args)

    monkeypatch.setattr(runtime, "store", store_spy)
    plans.append(get_physical_plan(query(spark, small_dir)))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )
