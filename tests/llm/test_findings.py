"""Test that joining findings to documents gives the same result by broadcast, Bloom filter or shuffle."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, struct

from seqrec.llm.corpus import join_by_key, select_id_and_text, select_key_ids, row_key
from seqrec.llm.key_filter import PAGE_BYTES, BloomFilter
from seqrec.runtime import BROADCAST_BYTES, HEAVY_KEY_ROWS, materialize
from tests.comparison import get_physical_plan
from tests.llm.corpora import documents, make_edge_case_documents

SATURATED_FILTER_CONF = {
    BROADCAST_BYTES.key: PAGE_BYTES,
    HEAVY_KEY_ROWS.key: 500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(20_000), "id", 20_000, max_bytes=1 << 20)
    candidates_df, rejected_df = bloom_filter.split(spark.range(120_000), "id")
    assert rejected_df.agg(F.min("id")).first()[0] >= 20_000
    assert 20_000 <= candidates_df.count() == 120_000 - rejected_df.count() < 21_000
    assert "Exchange hashpartitioning" not in get_physical_plan(
        candidates_df
    ) + get_physical_plan(rejected_df)


def test_bloom_filter_is_built_only_within_size_limit(spark):
    assert (
        BloomFilter.of(
            spark.range(20_000), "id", 20_000, 2 * PAGE_BYTES
        ).bitmaps.count()
        == 2
    )
    assert BloomFilter.of(spark.range(20_000), "id", 20_000, PAGE_BYTES) is None
    assert BloomFilter.of(spark.range(0), "id", 0, 0) is None
    candidates_df, rejected_df = BloomFilter.of(
        spark.range(0), "id", 0, PAGE_BYTES
    ).split(spark.range(9), "id")
    assert (candidates_df.count(), rejected_df.count()) == (0, 9)


def test_select_key_ids_prunes_text_column(spark):
    materialized_df = materialize(
        select_id_and_text(documents(spark, [(7, "some words")]))
    )
    ids_df = select_key_ids(
        materialized_df.withColumn(
            "key", struct(row_key().alias("row"), lit(0).alias("start"))
        ),
        "key",
    )
    assert ids_df.collect() == [
        (7,)
    ] and "ReadSchema: struct<doc_id:bigint>" in get_physical_plan(ids_df)


@pytest.mark.parametrize("copies", [0, 30])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_with_saturated_bloom_filter_matches_plain_join(spark, how, copies):
    session = spark.newSession()
    for key, value in SATURATED_FILTER_CONF.items():
        session.conf.set(key, value)
    rows = make_edge_case_documents() + [
        (i, f"text {i}") for i in [*range(0, 40_000, 97), *[5] * copies]
    ]
    docs_df = documents(session, rows).withColumns(
        {"page": lit(1), "bitmap": lit(None).cast("int")}
    )
    lookup_df = session.range(10_000).select(
        col("id").alias("doc_id"), concat(lit("text "), "id").alias("text")
    )
    lookup_df = lookup_df.union(
        docs_df.filter("doc_id IS NULL OR doc_id IN (900, 905)")
        .select("doc_id", "text")
        .distinct()
    )
    findings_df = lookup_df.select(
        row_key().alias("key"), length("text").alias("finding")
    )

    joined_df = join_by_key(docs_df, row_key(), findings_df, how)
    expected_df = (
        docs_df.withColumn("on", row_key())
        .join(findings_df.toDF("on", "finding"), "on", how)
        .drop("on")
    )
    assert any("key-filter" in path for path in joined_df.inputFiles())
    assert ("_salt_" in get_physical_plan(joined_df)) == bool(copies)
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())
