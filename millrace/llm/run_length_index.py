"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a shard of texts.

Only the BWT runs are stored, with suffix array samples for each run's first and last row
(Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space", 2020). More repetitive texts produce fewer runs.
"""

from dataclasses import dataclass

import numpy as np

from millrace.llm.batches import find_run_offsets

# Symbol encoding: 0 is end padding, 1 terminates each text, and a byte is its value plus 2.
_SEPARATOR, _SYMBOL_BITS, _WORD_SYMBOLS = 1, 9, 7


@dataclass(frozen=True)
class RunLengthIndex:
    """Stores the symbol, length, and first and last suffix array samples of each BWT run.

    ``words`` gives random access to the text by packing the seven symbols starting at each
    position into one integer.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> "RunLengthIndex":
        """Build the index from a sequence of symbols in the range 1 to 511."""
        padded = np.concatenate([text, np.zeros(_WORD_SYMBOLS, np.int64)])
        words = np.zeros(len(text) + 1, np.int64)
        for offset in range(_WORD_SYMBOLS):
            words <<= _SYMBOL_BITS
            words |= padded[offset : offset + len(words)]
        suffix_array = _build_suffix_array(words)
        bwt = padded[suffix_array - 1]
        run_offsets = find_run_offsets(bwt)
        first_rows = run_offsets[:-1]
        last_rows = run_offsets[1:] - 1
        return cls(
            bwt[first_rows],
            np.diff(run_offsets),
            suffix_array[first_rows],
            suffix_array[last_rows],
            words,
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        The longest match is in an adjacent BWT row. Within a run, both rows are preceded by the
        same symbol, so the match is a suffix of the previous position's match. New matches can
        only start at run boundaries, where they are measured between the two samples. A running
        maximum then propagates the farthest match end along the text.
        """
        prev_samples = self.last_samples[:-1]
        next_samples = self.first_samples[1:]
        lcp = self._common_lengths(prev_samples, next_samples)
        positions = np.arange(self.lengths.sum())
        match_ends = positions.copy()
        match_ends[prev_samples] += lcp
        match_ends[next_samples] = np.maximum(
            match_ends[next_samples], next_samples + lcp
        )
        return (np.maximum.accumulate(match_ends) - positions)[:-1]

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct positions."""
        lcp = np.zeros(len(left), np.int64)
        diff_bits = self.words[left] ^ self.words[right]
        active = np.flatnonzero(diff_bits == 0)
        while len(active):
            lcp[active] += _WORD_SYMBOLS
            offsets = lcp[active]
            diff_bits[active] = (
                self.words[left[active] + offsets] ^ self.words[right[active] + offsets]
            )
            active = active[diff_bits[active] == 0]
        for n_symbols in range(1, _WORD_SYMBOLS):
            lcp += diff_bits < 1 << n_symbols * _SYMBOL_BITS
        return lcp


def compute_matching_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-byte matching statistics for concatenated texts, clipped at text boundaries."""
    text = np.insert(data.astype(np.int64) + 2, offsets[1:], _SEPARATOR)
    match_lengths = RunLengthIndex.of(text).matching_statistics()[text != _SEPARATOR]
    return np.minimum(
        match_lengths, np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    )


def _build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    suffix_array = np.argsort(words)
    ranks = np.empty(len(words), np.int64)
    rows = np.arange(len(words))
    suffixes = suffix_array
    keys = words[suffix_array]
    prefix_len = _WORD_SYMBOLS
    while len(rows):
        group_offsets = find_run_offsets(keys)
        sizes = np.diff(group_offsets)
        group_ranks = np.repeat(rows[group_offsets[:-1]], sizes)
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = group_ranks[tied] << 32 | ranks[suffixes + prefix_len]
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        prefix_len = prefix_len * 2
        suffix_array[rows] = suffixes
    return suffix_array
