"""Predefined corpus queries. Each applies one operator, with its production settings, to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2

from seqrec.llm.corpus import read_corpus_table
from seqrec.llm.exact_dedup import ExactDeduplicator
from seqrec.llm.jaccard_join import find_near_duplicate_groups
from seqrec.llm.licenses import scan_licenses
from seqrec.llm.mixing import Mix, mix_sources, cyclic_weights
from seqrec.llm.neighbours import nearest_neighbours
from seqrec.llm.packing import pack_documents, explode_sequence_pieces
from seqrec.llm.quality import CompressionClassifier, score_documents, train_classifier
from seqrec.llm.substring_dedup import remove_repeated_passages
from seqrec.llm.token_files import read_token_files, write_token_files
from seqrec.llm.tokenization import Vocabulary, get_tokenizer_path
from seqrec.llm.url_filter import RULE_SCHEMA, filter_urls
from seqrec.runtime import create_local_df, new_scratch_path, repartition_if_small
from seqrec.sources.tables import table_path

SEQUENCE_TOKENS = 1024
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Train a quality classifier on the documents, excluding the labels of the 20% holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return train_classifier(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with cyclic source weights 5, 2, 1 and at most two epochs per source."""
    return mix_sources(docs, cyclic_weights(5, 2, 1), share=1.5, max_epochs=2)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of byte-level BPE tokens, using id 0 as the end-of-document token."""
    vocabulary = Vocabulary(
        docs.sparkSession, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return pack_documents(docs, vocabulary, SEQUENCE_TOKENS)


def get_pieces_with_checksums(sequences: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, with its token ids and their checksum."""
    return explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for license notices."""
    return scan_licenses(_read_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page is allowed, based on the URL rules or its host's rank in the link graph."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mixed_docs = build_training_mix(_read_documents(spark, data_dir)).documents
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    scored = score_documents(
        repartition_if_small(docs), train_quality_model(docs, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after whitespace normalization."""
    deduplicator = ExactDeduplicator(
        spark, table_path(data_dir, "documents"), new_scratch_path(spark, "exact-dedup")
    )
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return (
        deduplicator.catch_up()
        .decisions()
        .select("doc_id", "keep_id", "group_size", "kept", text_sha256)
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens and return one row per document piece."""
    return get_pieces_with_checksums(
        build_training_sequences(_read_documents(spark, data_dir))
    ).drop("ids")


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token files, then read back each document's offset, length and checksum."""
    folder = new_scratch_path(spark, "token-files")
    vocabulary = Vocabulary(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    write_token_files(_read_documents(spark, data_dir), vocabulary, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
