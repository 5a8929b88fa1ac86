"""Pages of similar token sets, for batched page-to-page Jaccard similarity comparisons."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gridpanel.llm.arrays import lengths_to_offsets

_FIELD_DTYPES = (np.int64, np.int8, np.int32, np.int32, np.int64, np.int64)


class Page(NamedTuple):
    """Token sets stored as their union plus each set's symmetric difference from a shared core.

    The *core* contains the tokens found in most members. ``signs`` is -1 for core tokens, where a
    difference means the token is missing, and 1 for all others. The differences of member ``i``
    are the indices into ``union`` in ``differences[bounds[i]:bounds[i + 1]]``. A member's size may
    include tokens omitted from the page.
    """

    union: np.ndarray
    signs: np.ndarray
    differences: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    clusters: np.ndarray

    @classmethod
    def of(
        cls, token_sets: list[np.ndarray], sizes: np.ndarray, clusters: np.ndarray
    ) -> Page:
        union, frequencies = np.unique(np.concatenate(token_sets), return_counts=True)
        signs = np.where(2 * frequencies > len(token_sets), -1, 1)
        core = np.flatnonzero(signs < 0)
        diffs = [
            np.setxor1d(union.searchsorted(tokens), core, assume_unique=True)
            for tokens in token_sets
        ]
        return cls(
            union,
            signs,
            np.concatenate(diffs),
            lengths_to_offsets([*map(len, diffs)]),
            sizes,
            clusters,
        )

    @classmethod
    def from_blobs(cls, blobs: list[bytes]) -> Page:
        return cls(*map(np.frombuffer, blobs, _FIELD_DTYPES))

    def as_blobs(self) -> list[bytes]:
        return [
            values.astype(dtype).tobytes() for values, dtype in zip(self, _FIELD_DTYPES)
        ]

    def members(self) -> Iterator[np.ndarray]:
        """Yield each member's tokens as indices into ``union``."""
        core = np.flatnonzero(self.signs < 0)
        for start, end in pairwise(self.bounds):
            yield np.setxor1d(core, self.differences[start:end], assume_unique=True)

    def overlaps(self, indices: np.ndarray) -> np.ndarray:
        """Return the size of each member's intersection with the given ``union`` indices."""
        deltas = np.zeros(len(self.union), np.int8)
        deltas[indices] = self.signs[indices]
        prefix_sums = lengths_to_offsets(deltas.take(self.differences))
        return np.count_nonzero(deltas[indices] < 0) + np.diff(prefix_sums[self.bounds])


def find_cluster_links(
    queries: Page, page: Page, threshold_pct: int
) -> set[tuple[int, int]]:
    """Return cluster pairs that connect all matching members, with no more pairs than members.

    A query's overlap with the page's union is an upper bound on its overlap with any member, so
    per-member overlaps are computed only if that bound meets the Jaccard threshold.
    """

    def meets_threshold(
        overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (100 + threshold_pct) * overlap >= threshold_pct * size_sum

    page_indices = page.union.searchsorted(queries.union)
    is_shared = page.union.take(page_indices, mode="clip") == queries.union
    links = set()
    roots = page.clusters.copy()
    min_size = page.sizes.min()
    for indices, size, cluster in zip(
        queries.members(), queries.sizes, queries.clusters.tolist()
    ):
        shared_indices = page_indices[indices[is_shared[indices]]]
        if (
            not meets_threshold(len(shared_indices), size + min_size)
            or (roots == cluster).all()
        ):
            continue
        matched_roots = set(
            roots[
                meets_threshold(page.overlaps(shared_indices), size + page.sizes)
            ].tolist()
        )
        links.update((cluster, root) for root in matched_roots if root != cluster)
        if len(matched_roots) > 1:
            roots[np.isin(roots, list(matched_roots))] = min(matched_roots)
    return links
