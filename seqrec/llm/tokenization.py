"""Tokenize text inside Spark tasks, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import copy
import os
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import AddedToken, Tokenizer

from seqrec.functions.batches import Ragged, from_ragged, segment_sums, to_ragged
from seqrec.llm.corpus import select_id_and_text
from seqrec.llm.words import binary_rows, utf8_bytes

_WORD_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
# Delimits words batched into one tokenizer call. It is a Unicode noncharacter, so it rarely appears in text.
_SEPARATOR = "\uffff"
_PUNCTUATION = b".,;:!?"
# Covers cases where tokenization may depend on context across a split: whitespace, punctuation, marks, digits and case.
_PROBE_TEXT = (
    " It's  one of the\n\n best \t(e.g. 1 000 ,   x  y) . . . ΟΔΟΣ e \u0301 中文 字 "
    "in the U.S.\nYes, example.com?!\nOk\r\n "
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))


class Vocabulary:
    """A tokenizer and its end-of-document token id. The file is read once and broadcast to the executors.

    With ``special_as_text``, special tokens that appear in the input are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, special_as_text: bool = False
    ):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._special_as_text = special_as_text
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> CachingEncoder:
        """Return this Python worker's encoder. It lives as long as the broadcast, so tasks share its word cache."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(worker_state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = self._special_as_text
            worker_state["encoder"] = CachingEncoder(tokenizer, self.end_id)
        return worker_state["encoder"]


class CachingEncoder:
    """An encoder that caches token ids per word while matching the underlying tokenizer's output.

    Per-word caching requires words to be tokenized independently, as they usually are. This is checked against
    a probe text and the tokenizer's added tokens; on a mismatch, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._by_word = True
        self._known = pa.table(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.uint32())),
            }
        )
        # Text is split on added tokens before any other processing, so separated words are encoded independently.
        self._parting = copy.copy(tokenizer)
        self._parting.encode_special_tokens = tokenizer.encode_special_tokens
        self._parting.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        probe = " x ".join(
            [
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
                _PROBE_TEXT,
            ]
        )
        self._by_word = self.encode(pa.array([probe])).values[:-1].tolist() == _ids(
            tokenizer, probe
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as uint32 token ids, followed by the end-of-document id."""
        data, offsets = utf8_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            binary_rows(data, np.diff(boundaries)).view(pa.string()).dictionary_encode()
        )
        ids, tokens_per_word = to_ragged(
            self._ids_of(words.dictionary).take(words.indices)
        )
        tokens_per_text = segment_sums(
            tokens_per_word.astype(np.int64),
            np.diff(np.searchsorted(boundaries, offsets)),
        )
        # The worker outlives the task, so return Arrow's unused memory to the OS.
        pa.default_memory_pool().release_unused()
        return Ragged(
            np.insert(ids, np.cumsum(tokens_per_text), self._end_id),
            tokens_per_text + 1,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, tokenizing and caching any cache misses. ``words`` must be distinct."""
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_entries = pa.table(
            {
                "word": misses,
                "ids": self._tokenized(misses.to_numpy(zero_copy_only=False)),
            }
        )
        # Frequent words tend to be cached early, so evict the newest entries when the cache is full.
        retained = (
            self._known
            if self._known.nbytes < _WORD_CACHE_BYTES
            else self._known[: len(self._known) * 3 // 4]
        )
        self._known = pa.concat_tables([retained, new_entries]).combine_chunks()
        resolved = pa.concat_tables([hits, new_entries])
        return (
            resolved["ids"].combine_chunks().take(pc.index_in(words, resolved["word"]))
        )

    def _tokenized(self, words: Sequence[str]) -> pa.Array:
        if not self._by_word or _SEPARATOR in "".join(words):
            return pa.array(
                [_ids(self._tokenizer, word) for word in words], pa.list_(pa.uint32())
            )
        ids = array("I")
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids.fromlist(
                _ids(
                    self._parting,
                    _SEPARATOR.join([*words[start : start + _WORDS_PER_CALL], ""]),
                )
            )
        is_separator = np.asarray(ids) == self._parting.token_to_id(_SEPARATOR)
        return from_ragged(
            np.asarray(ids)[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark split points: before a space or newline after a word, after a single newline, and before punctuation."""
    is_non_space = data > 0x20
    is_letter = (data | 0x20) - ord("a") < 26
    is_newline = data == 0x0A
    # In UTF-8, non-ASCII whitespace starts with C2 (two bytes) or with E1 to E3 (three bytes).
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_punctuation = np.any([data == byte for byte in _PUNCTUATION], axis=0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_non_space[:-1] & ((data == 0x20) | is_newline)[1:]
        | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[2:-1] |= is_non_space[:-2] & is_newline[1:-1] & is_letter[2:]
    return is_boundary
