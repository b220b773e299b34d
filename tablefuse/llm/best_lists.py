"""The best few of many groups, kept in arrays while candidates stream past."""

from __future__ import annotations

import numpy as np

#: Marks an unused place; no score is as low.
EMPTY = -(2**63 - 1)


class BestLists:
    """For each group the ``k`` candidates with the highest scores, equal scores by ascending id."""

    def __init__(self, groups: int, k: int) -> None:
        self.scores = np.full((groups, k), EMPTY, np.int64)
        self.ids = np.full((groups, k), np.iinfo(np.int64).max, np.int64)

    @property
    def least(self) -> np.ndarray:
        """What a candidate must score at least to enter each list."""
        return self.scores[:, -1]

    def offer(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Let candidates, each for one group, take their places."""
        touched, at = np.unique(groups, return_inverse=True)
        k = self.scores.shape[1]
        at = np.r_[at, np.repeat(np.arange(len(touched)), k)]
        scores, ids = np.r_[scores, self.scores[touched].ravel()], np.r_[ids, self.ids[touched].ravel()]
        order = np.lexsort((ids, -scores, at))
        place = np.arange(len(at)) - np.searchsorted(at[order], np.arange(len(touched)))[at[order]]
        order = order[place < k]
        self.scores[touched], self.ids[touched] = scores[order].reshape(-1, k), ids[order].reshape(-1, k)

    def filled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, id and score of all candidates kept."""
        group, place = np.nonzero(self.scores != EMPTY)
        return group, self.ids[group, place], self.scores[group, place]
