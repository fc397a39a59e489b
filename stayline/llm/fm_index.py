"""An FM-index over the word ids of one shard, with support for batched searches."""

import numpy as np

from stayline.llm.arrays import lengths_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be the only 0.

    Uses prefix doubling. Suffixes are first sorted by as many symbols as fit in an int64. Ties are
    then broken by the rank of the remaining suffix, doubling the compared prefix each round.
    """
    n = len(symbols)
    bit_width = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // bit_width
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys[: max(n - offset, 0)] |= symbols[offset:]

    suffixes = np.arange(n)
    ranks = np.empty(n, np.int64)
    tied = np.arange(n)
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied] = suffixes[tied[order]]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        ranks[starts] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * n + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, as a wavelet matrix (Claude and Navarro, 2012).

    Each level stably partitions the symbols by one bit, least significant first, so the leaves are
    sorted. A top-down traversal therefore ends at the number of smaller symbols plus the rank of
    the symbol itself, which is the LF mapping that backward search needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each query symbol, count all smaller symbols plus equal ones before its position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            ones_before = bits.rank(positions)
            is_set = bits[positions] if symbols is None else symbols >> level & 1
            positions = np.where(
                is_set, bits.n_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_every == 0
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._n_rows = len(text)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching row and match count, using backward search.

        Phrases are the slices of ``symbols`` given by ``starts`` and ``lengths``. Symbols absent
        from the indexed text must be encoded as 0.
        """
        bounds = np.tile([[0], [self._n_rows]], len(starts))
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            new_bounds = self._transform.sorted_rank(bounds[:, active], symbol) * (
                symbol > 0
            )
            bounds[:, active] = new_bounds
            active = active[
                (new_bounds[0] < new_bounds[1]) & (lengths[active] > n_matched)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
