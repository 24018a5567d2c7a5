"""Shingle overlap counts between one text and many similar texts, at a cost that scales with their differences.

Texts from the same template share most of their shingles, so a standard inverted index would list every text under
each of those. Here, the posting list of a common shingle (one found in most texts) holds the few texts that *lack* it.
"""

import numpy as np
import pyarrow.compute as pc

from channelmart.llm import ragged
from channelmart.llm.probminhash import WeightedSets


class OverlapIndex:
    """Inverted index over the sets at ``indexed_rows``, which can be probed with any set in ``sets``."""

    def __init__(self, sets: WeightedSets, indexed_rows: np.ndarray):
        self._bounds = sets.bounds
        self._count = len(indexed_rows)
        self._shingles = pc.dictionary_encode(sets.hashes).indices.to_numpy()
        sizes = sets.sizes[indexed_rows]
        shingles = self._shingles[ragged.ranges(sets.bounds[indexed_rows], sizes)]
        set_ids = ragged.owners(sizes)
        self._is_usual = 2 * np.bincount(
            shingles, minlength=self._shingles.max(initial=0) + 1
        ) > len(indexed_rows)
        self._usual, is_common = (
            np.flatnonzero(self._is_usual),
            self._is_usual[shingles],
        )

        is_missing = np.ones((len(self._usual), len(indexed_rows)), bool)
        is_missing[
            np.searchsorted(self._usual, shingles[is_common]), set_ids[is_common]
        ] = False
        self._lacking, (missing_shingle_idx, missing_set_ids) = is_missing.sum(
            axis=0
        ), np.nonzero(is_missing)
        posting_keys = np.concatenate(
            [shingles[~is_common], self._usual[missing_shingle_idx]]
        )
        self._listed = np.concatenate([set_ids[~is_common], missing_set_ids]).astype(
            np.int32
        )[np.argsort(posting_keys)]
        self._lists = ragged.sizes_to_bounds(
            np.bincount(posting_keys, minlength=len(self._is_usual))
        )

    def shared_with(self, set_idx: int) -> np.ndarray:
        """Return the number of shingles that the set at ``set_idx`` shares with each indexed set.

        This is its number of common shingles, minus the common shingles missing from the indexed set, plus the
        deviations they share: rare shingles that both have and common shingles that both lack.
        """
        shingles = self._shingles[self._bounds[set_idx] : self._bounds[set_idx + 1]]
        is_common = self._is_usual[shingles]
        deviations = np.concatenate(
            [
                shingles[~is_common],
                np.setdiff1d(self._usual, shingles[is_common], assume_unique=True),
            ]
        )
        starts = self._lists[deviations]
        postings = self._listed[
            ragged.ranges(starts, self._lists[deviations + 1] - starts)
        ]
        return (
            is_common.sum()
            - self._lacking
            + np.bincount(postings, minlength=self._count)
        )
