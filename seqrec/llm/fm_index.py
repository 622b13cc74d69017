"""A word-level FM-index for a single shard, with search vectorized across passages.

The Burrows-Wheeler transform is stored in a frequency-balanced wavelet tree, whose size in bits per word is
close to the text's entropy. Matching statistics follow Ohlebusch, Gog and Kügel (2010): use backward search,
and when a match can't be extended, fall back to the enclosing longest common prefix (LCP) interval.
"""

from __future__ import annotations

import numpy as np

from seqrec.functions.batches import Ragged


class WaveletTree:
    """Answers rank queries over a sequence with a dense alphabet 0, 1, ... of at least two symbols.

    Each node splits its symbol range into halves of similar total frequency, so frequent symbols are near the root.
    All nodes share one bit vector.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = offsets = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        bits = []
        sizes = []
        splits = []
        children = []
        num_nodes = 1
        while len(low):
            split = np.clip(
                np.searchsorted(offsets, (offsets[low] + offsets[high]) // 2),
                low + 1,
                high - 1,
            )
            sizes.append(offsets[high] - offsets[low])
            goes_right = symbols >= np.repeat(split.astype(symbols.dtype), sizes[-1])
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            bits.append(goes_right)
            splits.append(split)
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T
            )
            symbols = np.concatenate(
                [np.compress(~goes_right, symbols), np.compress(goes_right, symbols)]
            )
            symbols = symbols[np.repeat(is_internal, offsets[high] - offsets[low])]
            low = low[is_internal]
            high = high[is_internal]
            num_nodes = num_nodes + is_internal.sum()

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self.bits = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_block = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)]
        )
        self._split = np.concatenate(splits)
        self._child = np.concatenate(children).ravel()
        self._start = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        self._ones_before_node = self._ones(self._start)

    def _ones(self, end: np.ndarray) -> np.ndarray:
        block = end >> 6
        mask = ((1 << (end & 63)) - 1).view(np.uint64)
        return self._ones_before_block[block] + np.bitwise_count(
            self.bits[block] & mask
        )

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each position in the corresponding column of ``ends``."""
        result = np.empty_like(ends)
        column = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(column):
            goes_right = symbols >= self._split[node]
            ones = self._ones(self._start[node] + ends) - self._ones_before_node[node]
            ends = np.where(goes_right, ones, ends - ones)
            node = self._child[2 * node + goes_right]
            done = np.flatnonzero(node < 0)
            active = np.flatnonzero(node >= 0)
            result[:, column[done]] = ends.take(done, axis=1)
            column = column[active]
            node = node[active]
            symbols = symbols[active]
            ends = ends.take(active, axis=1)
        return result


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array (by prefix doubling) and the LCP array. Each 0 is treated as a unique sentinel."""
    is_sentinel = text == 0
    ranks = [
        np.where(
            is_sentinel, np.cumsum(is_sentinel) - 1, text + (is_sentinel.sum() - 1)
        ).astype(np.int32)
    ]
    while True:
        keys = ranks[-1].astype(np.int64) << 32
        step = 1 << (len(ranks) - 1)
        keys[:-step] |= ranks[-1][step:]
        suffix_array = np.argsort(keys)
        dense_ranks = np.concatenate([[0], np.cumsum(np.diff(keys[suffix_array]) != 0)])
        if dense_ranks[-1] == len(text) - 1:
            break
        ranks.append(np.empty_like(ranks[0]))
        ranks[-1][suffix_array] = dense_ranks
    lcp = np.zeros(len(text) - 1, np.int64)
    for level in reversed(range(len(ranks))):
        lcp += (
            ranks[level][suffix_array[:-1] + lcp]
            == ranks[level][suffix_array[1:] + lcp]
        ) << level
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior position. Both ends must be the smallest."""
    nearest = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FMIndex:
    """Indexes passages of word ids below ``vocab_size`` for matches of up to ``max_match_length`` words.

    Requires at least one word. Matches never cross passage boundaries. Neither the text nor its suffix
    array is retained.
    """

    def __init__(self, passages: Ragged, vocab_size: int, max_match_length: int):
        self.longest = max_match_length
        counts = np.bincount(passages.values, minlength=vocab_size)
        ids_by_frequency = np.argsort(-counts)[: np.count_nonzero(counts)]
        self._symbol = np.zeros(vocab_size, np.int32)
        self._symbol[ids_by_frequency] = np.arange(1, len(ids_by_frequency) + 1)
        text = np.insert(self._symbol[passages.values], np.cumsum(passages.lengths), 0)

        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        lcp_dtype = np.min_scalar_type(-max_match_length - 1)
        self._common = np.pad(
            np.minimum(lcp, max_match_length), 1, constant_values=-1
        ).astype(lcp_dtype)
        self._left = _previous_smaller(self._common)
        self._right = self.size - _previous_smaller(self._common[::-1].copy())[::-1]
        # Suffixes with the same first ``max_match_length`` words form a run; full matches need one passage id per run.
        self._runs = np.flatnonzero(self._common[:-1] < max_match_length).astype(
            np.int32
        )
        passage_ids = np.repeat(
            np.arange(len(passages.lengths), dtype=np.int32), passages.lengths + 1
        )
        self._first_holder = np.minimum.reduceat(passage_ids[suffix_array], self._runs)

    def matching_statistics(self, passages: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and passage id of the longest indexed match starting at each word of ``passages``.

        Lengths are capped at ``self.longest``. For matches that reach the cap, the id is that of the first
        indexed passage containing the match; otherwise it is -1.
        """
        symbols = self._symbol[passages.values]
        lengths = np.zeros(len(symbols), np.int32)
        bwt_rows = np.zeros(len(symbols), np.int32)
        starts = np.cumsum(passages.lengths) - passages.lengths
        state = np.stack(
            [
                starts + passages.lengths - 1,
                starts,
                0 * starts,
                0 * starts,
                0 * starts + self.size,
            ]
        )
        while (state := np.compress(state[0] >= state[1], state, axis=1)).size:
            position, _, match_length, low, high = state
            symbol = symbols[position]
            next_interval = self.transform.smaller[symbol] + self.transform.rank(
                symbol, state[3:]
            )
            can_extend = (next_interval[0] < next_interval[1]) & (symbol > 0)
            needs_fallback = ~can_extend & (match_length > 0)
            np.copyto(state[3:], next_interval, where=can_extend)
            match_length += can_extend
            lengths[position], bwt_rows[position] = match_length, low
            position -= ~needs_fallback

            boundary = np.where(self._common[low] >= self._common[high], low, high)
            parent_lcp = self._common[boundary]
            match_length[:] = np.where(
                needs_fallback, parent_lcp, np.minimum(match_length, self.longest - 1)
            )
            np.copyto(
                state[3:],
                [self._left[boundary], self._right[boundary]],
                where=parent_lcp >= match_length,
            )

        passage_ids = np.full(len(symbols), -1, np.int32)
        is_full = lengths == self.longest
        passage_ids[is_full] = self._first_holder[
            np.searchsorted(self._runs, bwt_rows[is_full], side="right") - 1
        ]
        return lengths, passage_ids
