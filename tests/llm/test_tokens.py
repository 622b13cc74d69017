import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from seqrec.llm import queries
from seqrec.llm.corpus import read_corpus_table
from seqrec.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    padded_ids,
    explode_sequence_pieces,
)
from seqrec.llm.token_files import TokenPart, read_token_files, write_token_files
from seqrec.llm.tokenization import CachingEncoder, Vocabulary, get_tokenizer_path
from seqrec.runtime import create_local_df
from tests.llm.corpora import (
    collect_multiset,
    documents,
    library_tokenizer,
    make_edge_case_documents,
    make_random_words,
    text_of,
    token_ids,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *"   \n\t\x85\xa0\u2003\u3000\u0301\uffffaΣ中'1!.,\n",
    "s",
    "the",
    "'re",
    "<|endoftext|>",
    "\U0001f600",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
    | st.text(max_size=20),
    max_size=5,
)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def make_varied_documents():
    return [
        (i, text_of(make_random_words(i, i * 7 % 90))) for i in range(200)
    ] + make_edge_case_documents()


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = token_ids(BYTES, text, 0)
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), as_bytes(ids[start : start + capacity])


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = CachingEncoder(library_tokenizer(name), 7)
    assert encoder._by_word
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected = [token_ids(name, text, 7) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert CachingEncoder(tokenizer, 9).encode(pa.array(["e e"])).values.tolist() == [
        2,
        0,
        9,
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_remaining_capacity_matches_linear_search(case):
    capacity, lengths = case
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(capacity - np.bincount(bin_ids, lengths)) == sorted(
        remaining_capacities
    )


def test_every_token_is_packed_once(either_spark):
    rows = make_varied_documents() + [(5000, "one row, repeated")] * 60
    vocabulary = Vocabulary(either_spark, get_tokenizer_path(BYTES), 0)
    sequences_df = pack_documents(
        documents(either_spark, rows), vocabulary, 100, shard_bytes=90_000
    )
    pieces = explode_sequence_pieces(sequences_df).collect()
    assert Counter((p.doc_id, p.start, p.doc_tokens, p.ids) for p in pieces) == Counter(
        expected_pieces(rows, 100)
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 100 and sum(lengths) > 0.98 * 100 * len(lengths)


def test_packing_is_independent_of_input_order(spark):
    rows = make_varied_documents()[:200]
    vocabulary = Vocabulary(spark, get_tokenizer_path(BYTES), 0)
    forward_df, reversed_df = (
        pack_documents(documents(spark, data), vocabulary, 64, 500)
        for data in (rows, rows[::-1])
    )
    assert collect_multiset(forward_df, "sequence_id", "ids") == collect_multiset(
        reversed_df, "sequence_id", "ids"
    )


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    sequences_df = create_local_df(
        spark, [(n, as_bytes([5] * n)) for n in (3, 4, 8)], "length bigint, ids binary"
    )
    padded = [ids for [ids] in sequences_df.select(padded_ids(8, 258)).collect()]
    assert padded == [
        as_bytes([5] * 3 + [258] * 5),
        as_bytes([5] * 4),
        as_bytes([5] * 8),
    ]


@pytest.mark.parametrize(("end_id", "dtype"), [(1, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_in_id_order(spark, output, end_id, dtype):
    rows = make_varied_documents()[::-1]
    vocabulary = Vocabulary(spark, get_tokenizer_path(WORDS), end_id)
    manifest = write_token_files(documents(spark, rows), vocabulary, f"{output}/a b")
    actual = read_token_files(spark, f"{output}/a b").orderBy("start").collect()
    expected = Counter(
        (doc_id, as_bytes(token_ids(WORDS, text, end_id))) for doc_id, text in rows
    )
    assert Counter((r.doc_id, r.ids) for r in actual) == expected
    assert [r.doc_id for r in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [r.start for r in actual] + [manifest["tokens"]] == list(
        accumulate((r.n_tokens for r in actual), initial=0)
    )

    all_ids = np.concatenate(
        [
            np.memmap(f"{output}/a b/{part['name']}.tokens", dtype, "r")
            for part in manifest["parts"]
        ]
    )
    assert len(manifest["parts"]) > 1 and as_bytes(all_ids) == b"".join(
        r.ids for r in actual
    )
    assert (
        as_bytes(
            TokenPart(f"{output}/a b", manifest["parts"][0]["name"], dtype).tokens(3, 4)
        )
        == actual[3].ids
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), vocabulary, f"{output}/a b")


def test_handles_empty_input_and_invalid_utf8(spark, output):
    vocabulary = Vocabulary(spark, get_tokenizer_path(BYTES), 0)
    assert pack_documents(documents(spark, []), vocabulary).count() == 0
    assert write_token_files(documents(spark, []), vocabulary, output)["parts"] == []
    assert read_token_files(spark, output).count() == 0
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert pack_documents(invalid_utf8_df, vocabulary).first().ids == as_bytes(
        token_ids(BYTES, "a\ufffdb", 0)
    )


def test_queries_match_the_library_tokenizer(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    pieces = queries.packing(spark, medium_dir).collect()
    expected = {
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces(rows, 1024)
    }
    assert sorted(
        (p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces
    ) == sorted(expected)
    assert np.mean(sequence_lengths(pieces)) > 0.97 * 1024

    ids = [token_ids(WORDS, text, 1) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row.doc_id, start, len(tokens), zlib.crc32(as_bytes(tokens)))
        for row, start, tokens in zip(rows, starts, ids)
    ]
    assert (
        sorted(map(tuple, queries.token_files(spark, medium_dir).collect())) == expected
    )
