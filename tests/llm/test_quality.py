import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seqrec.llm import quality, queries
from seqrec.llm.corpus import read_corpus_table
from seqrec.llm.quality import (
    CompressionClassifier,
    filter_by_quality,
    score_documents,
    train_classifier,
)
from seqrec.runtime import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_words,
    text_of,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def junk(seed, num_words):
    """Generate synthetic corrupted words for low-quality documents."""
    return [f"{word.upper()}$$$" for word in make_random_words(seed, num_words, 300)]


def make_labelled_documents():
    return [
        (i, text_of(make_random_words(i, 150, 300) if i % 4 else junk(i, 150)))
        for i in range(120)
    ]


def labels(spark, *extra_rows):
    return create_local_df(
        spark,
        [(i, int(i % 4 > 0)) for i in range(120)] + list(extra_rows),
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(documents(spark, make_labelled_documents()), labels(spark))


def test_filter_uses_full_document_text(spark, model):
    bad_suffix_text = text_of(make_random_words(500, 2000, 300), junk(501, 20_000))
    bad_prefix_text = text_of(junk(502, 1000), make_random_words(503, 20_000, 300))
    df = documents(spark, [(1, bad_suffix_text), (2, bad_prefix_text)])
    assert filter_by_quality(df, model).columns == df.columns
    assert collect_sorted_rows(filter_by_quality(df, model), "doc_id") == [(2,)]


def test_model_round_trips_and_scores_all_edge_cases(spark, model, output):
    model.save(spark, output)
    assert CompressionClassifier.load(spark, output) == model
    scored_rows = score_documents(
        documents(spark, make_edge_case_documents()), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (900, 901)}) == 1


def test_training_is_unaffected_by_invalid_labels_duplicates_and_query_plan(
    large_spark, model
):
    rows = (
        make_labelled_documents()[::-1]
        + make_labelled_documents()[:9]
        + make_edge_case_documents()
    )
    edge_case_labels = [
        (0, 0),
        (None, 1),
        (903, None),
        (904, 2),
        (905, 0),
        (905, 1),
        (77_777, 0),
    ]
    assert (
        train_classifier(
            documents(large_spark, rows), labels(large_spark, *edge_case_labels)
        )
        == model
    )


def test_training_caps_sample_but_keeps_full_class_counts(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_classifier", lambda *args: args)
    df = documents(spark, make_labelled_documents())
    (negatives, positives), class_counts = train_classifier(
        df, labels(spark), rows_per_class=10, bytes_per_class=8000
    )
    assert (
        class_counts == [30, 90]
        and len(positives) == 10
        and 6500 < sum(map(len, negatives)) <= 8000
    )


@pytest.mark.parametrize(("given", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, given, score):
    df = documents(spark, make_labelled_documents()[:3])
    scored_df = score_documents(
        df, train_classifier(df, create_local_df(spark, given, LABEL_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_handles_empty_input_and_text_too_short_for_dictionary(spark):
    empty_df = documents(spark, [])
    assert (
        filter_by_quality(empty_df, train_classifier(empty_df, labels(spark))).count()
        == 0
    )
    negative, positive = b"", b"one short sentence"
    probabilities = quality.fit_classifier(
        [[negative], [positive]], [1, 1]
    ).probabilities([negative, positive])
    assert probabilities[0] < 0.5 < probabilities[1]


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, large_dir):
    scored_df = queries.quality_scores(spark, large_dir).where("held_out")
    held_out_pdf = scored_df.join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.97
    assert held_out_pdf.predicted[held_out_pdf.quality == 1].mean() > 0.99
    assert np.square(held_out_pdf.score - held_out_pdf.quality).mean() < 0.025


def test_query_ignores_held_out_labels(spark, small_dir, tmp_path):
    def flip_held_out_label(row):
        return (
            row | {"quality": 1 - row["quality"]}
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            else row
        )

    original = pq.read_table(f"{small_dir}/labels.parquet")
    altered = pa.Table.from_pylist(
        list(map(flip_held_out_label, original.to_pylist())), original.schema
    )
    pq.write_table(altered, tmp_path / "labels.parquet")
    shutil.copyfile(f"{small_dir}/documents.parquet", tmp_path / "documents.parquet")
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.quality_scores(spark, small_dir))
