"""FM-index (Ferragina and Manzini 2000) for batched phrase search over one shard's words."""

import numpy as np

from faunaflow.llm.batches import counts_to_offsets, run_offsets
from faunaflow.session import register_module_by_value

register_module_by_value(__name__)

SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector that supports constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._ones_before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        block = self._blocks[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        ranks = self._ones_before[positions >> 6] + np.bitwise_count(block & (mask - 1))
        return block & mask != 0, ranks


class WaveletTree:
    """A balanced wavelet tree, stored as one bit vector per level (Claude and Navarro 2012).

    Each level partitions the symbols by one bit, least significant first, so the leaves are in
    sorted order. Following a position down to a symbol's leaf yields the number of smaller symbols
    plus that symbol's rank at the position, which is the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaf level, following ``symbols`` or, by default, the stored ones."""
        for level, bit_vector in enumerate(self._levels):
            stored_bits, ranks = bit_vector.probe(positions)
            go_right = stored_bits if symbols is None else symbols >> level & 1
            positions = np.where(go_right, bit_vector.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase search index over a ``text`` of positive integers. The text itself is not stored.

    The Burrows-Wheeler transform is stored as a wavelet tree, and the suffix array is sampled
    every ``sample_interval`` text positions.
    """

    def __init__(self, text: np.ndarray, sample_interval: int = SUFFIX_SAMPLE_INTERVAL):
        terminated = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_interval == 0
        self._rows = len(terminated)
        self._largest = terminated.max()
        self._preceding = WaveletTree(terminated[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and row count for each phrase ``symbols[start : start + length]``."""
        bounds = np.tile([[0], [self._rows]], len(starts))
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((step < lengths) & (bounds[0] < bounds[1]))
            query_symbols = symbols[starts[active] + lengths[active] - 1 - step]
            in_range = (query_symbols > 0) & (query_symbols <= self._largest)
            bounds[:, active] = (
                self._preceding.descend(bounds[:, active], query_symbols) * in_range
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by stepping back to the nearest suffix array sample."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_idx = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            rows = self._preceding.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique zero sentinel.

    Suffixes are first sorted by as many symbols as fit into one integer. Ties are then resolved by
    prefix doubling, re-sorting only the tied suffixes in each round (Larsson and Sadakane 2007).
    """
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_length = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        group_offsets = run_offsets(keys[sort_order])
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = np.repeat(rows[group_offsets[:-1]], group_sizes)
        tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
