"""Numerical core of a hashed maximum-entropy model that predicts a token from its context.

Classes are the leaves of an 8-ary tree and are predicted with a hierarchical softmax. At each node,
every context feature hashes to a row of eight weights. These are added to the log priors of the
branches, so zero weights give the unigram model. The words of each class are the leaves of a
second such tree, whose depth depends on the class size.

See Goodman, "Classes for fast maximum entropy training" (2001), and Mikolov et al.,
"Strategies for training large scale neural network language models" (2011).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gridpanel.llm.arrays import lengths_to_offsets, enumerate_segments
from gridpanel.llm.words import MULTIPLIERS, mix64

_BRANCH_BITS = 3
_BRANCHES = 1 << _BRANCH_BITS
_BATCH_TOKENS = 4096
_MAX_WEIGHT_SUM = 30
_CACHE_LINE_BYTES = 64

# (token indices, weight row indices, branch priors, flat indices of the target branches)
_Decisions = tuple[slice | np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MaxentSettings:
    """Model architecture and training hyperparameters."""

    # Each feature combines the tokens at these distances: bigram, trigram and two skip-grams.
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    class_levels: int = 3
    table_bits: int = 18
    # Number of hash bits that select a word's leaf. Every word gets a leaf, however rare it is.
    leaf_bits: int = 20
    # Counts are broadcast for this many words and joined for the rest. Does not affect scores.
    shortlist_words: int = 1 << 19
    # Training reads each document once and merges the tasks' updates this many times.
    phases: int = 4
    least_tasks: int = 4
    tokens_per_task: int = 2_000_000
    # A weight row's step size is learning_rate / (prior_tokens + tokens seen by the row).
    learning_rate: float = 3.0
    prior_tokens: float = 100.0
    # Cap on the token count a row carries into the next phase, so float32 can still increment it.
    remembered_tokens: int = 1 << 22

    @property
    def class_count(self) -> int:
        return _BRANCHES**self.class_levels

    def initial_state(self) -> np.ndarray:
        """Return a zeroed state for one predictor: all weights, then each row's token count."""
        return np.zeros((_BRANCHES + 1) << self.table_bits, np.float32)

    def tables(self, state: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield views of the weights and per-row token counts for each predictor in ``state``."""
        # An unpickled array has a copy of its dtype, for which np.add.at takes a far slower path.
        for predictor_state in state.view(np.float32).reshape(
            -1, (_BRANCHES + 1) << self.table_bits
        ):
            weights, token_counts = np.split(
                predictor_state, [_BRANCHES << self.table_bits]
            )
            yield weights.reshape(-1, _BRANCHES), token_counts


def cache_aligned_copy(state: np.ndarray) -> np.ndarray:
    """Return a copy of ``state`` aligned so that no weight row spans two CPU cache lines."""
    buffer = np.empty(len(state) + _CACHE_LINE_BYTES, np.float32)
    aligned = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :][
        : len(state)
    ]
    aligned[:] = state
    return aligned


class _Predictor(ABC):
    """Base class for scoring and training on token batches. Training updates ``state`` in place."""

    def __init__(self, settings: MaxentSettings, state: np.ndarray):
        self._settings = settings
        ((self._weights, self._seen),) = settings.tables(state)
        self._factors: np.ndarray | None = None

    def contexts(self, tokens: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return a hash per feature and token, from positive token ids and their text positions."""
        tokens = tokens.astype(np.uint64)
        lagged_tokens = {
            distance: np.roll(tokens, distance) * (position >= distance)
            for distance in set().union(*self._settings.features)
        }
        contexts = np.empty((len(self._settings.features), len(tokens)), np.int64)
        for feature_idx, distances in enumerate(self._settings.features):
            hashes = np.full(len(tokens), feature_idx + 1, np.uint64)
            for distance in distances:
                hashes = hashes * MULTIPLIERS[0] + lagged_tokens[distance]
            contexts[feature_idx] = mix64(hashes) >> 32
        return contexts

    def log10_gains(self, contexts: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Return ``log10(P(outcome | context) / P(outcome))`` for each token."""
        if self._factors is None:
            # Exponentiate the whole table once instead of once per token.
            limit = _MAX_WEIGHT_SUM / len(contexts)
            factors = np.exp(self._weights.clip(-limit, limit))
            self._factors = cache_aligned_copy(factors.ravel()).reshape(factors.shape)
        gains = np.ones(len(outcomes))
        for batch, rows, priors, target_idx in self._decisions(contexts, outcomes):
            factors = _combine_feature_rows(self._factors, rows, np.multiply)
            gains[batch] *= factors.take(target_idx) / np.einsum(
                "tb,tb->t", factors, priors
            )
        return np.log10(gains)

    def learn(self, contexts: np.ndarray, outcomes: np.ndarray) -> None:
        """Take a gradient step on the log-likelihood for each mini-batch of tokens."""
        settings, self._factors = self._settings, None
        for _, rows, priors, target_idx in self._decisions(contexts, outcomes):
            scores = _combine_feature_rows(self._weights, rows, np.add)
            np.exp(
                scores.clip(-_MAX_WEIGHT_SUM, _MAX_WEIGHT_SUM, out=scores), out=scores
            )
            scores *= priors
            normalizer = scores @ np.ones(_BRANCHES, np.float32)
            # Subtracting the normalizer at the target branch leaves -normalizer * gradient.
            scores.ravel()[target_idx] -= normalizer
            rates = -settings.learning_rate / normalizer
            # Treat adjacent weights as one complex number to halve the number of scatter-adds.
            score_pairs = np.ascontiguousarray(scores.view(np.complex64).T)
            for feature_rows in rows:
                np.add.at(self._seen, feature_rows, np.float32(1))
                step_sizes = rates / (
                    settings.prior_tokens + self._seen.take(feature_rows)
                )
                deltas = score_pairs * step_sizes.astype(np.complex64)
                for weights, delta in zip(self._weights.view(np.complex64).T, deltas):
                    np.add.at(weights, feature_rows, delta)

    @abstractmethod
    def _decisions(
        self, contexts: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[_Decisions]:
        """Yield the branch decisions that lead to the outcomes, per mini-batch and tree level."""


class ClassPredictor(_Predictor):
    """Predicts a token's class."""

    def __init__(
        self, settings: MaxentSettings, class_priors: np.ndarray, state: np.ndarray
    ):
        super().__init__(settings, state)
        self._branch_shares = [
            _normalize_within_nodes(
                class_priors.reshape(_BRANCHES**level, _BRANCHES, -1).sum(axis=2)
            )
            for level in range(settings.class_levels)
        ]

    def _decisions(
        self, contexts: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[_Decisions]:
        settings = self._settings
        for start in range(0, len(outcomes), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            branch_offsets = np.arange(len(outcomes[batch])) * _BRANCHES
            for level, priors in enumerate(self._branch_shares):
                path = outcomes[batch] >> _BRANCH_BITS * (
                    settings.class_levels - 1 - level
                )
                node = path >> _BRANCH_BITS
                rows = (contexts[:, batch] + (node + len(priors))) & (
                    len(self._weights) - 1
                )
                target_idx = branch_offsets + (path & (_BRANCHES - 1))
                yield batch, rows, priors.take(node, axis=0), target_idx


class WordPredictor(_Predictor):
    """Predicts a word within its class. Word ids are indices into ``classes`` and ``probs``."""

    def __init__(
        self,
        settings: MaxentSettings,
        classes: np.ndarray,
        probs: np.ndarray,
        state: np.ndarray,
    ):
        super().__init__(settings, state)
        # Build bottom-up: group each class's items into nodes, which become the next level's items.
        # A slot encodes an item's node and branch, or is -1 once it is the only item in its class.
        self._levels = []
        items = np.argsort(classes, kind="stable")
        sizes = np.bincount(classes)
        while sizes.max() > 1:
            node_counts = np.where(sizes > 1, -(-sizes // _BRANCHES), 0)
            class_idx, position = enumerate_segments(sizes)
            slots = np.empty(len(items), np.int32)
            slots[items] = np.where(
                node_counts[class_idx],
                lengths_to_offsets(node_counts)[class_idx] * _BRANCHES + position,
                -1,
            )
            priors = np.zeros((node_counts.sum(), _BRANCHES))
            priors.ravel()[slots[slots >= 0]] = probs[slots >= 0]
            self._levels.append((slots, _normalize_within_nodes(priors)))
            items = np.arange(len(priors))
            sizes = node_counts
            probs = priors.sum(axis=1)

    def _decisions(
        self, contexts: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[_Decisions]:
        for start in range(0, len(outcomes), _BATCH_TOKENS):
            node = outcomes[start : start + _BATCH_TOKENS]
            batch = start + np.arange(len(node))
            node_offset = 0
            for slots, priors in self._levels:
                slot = slots.take(node)
                batch, slot = batch[slot >= 0], slot[slot >= 0]
                if not len(batch):
                    break
                node = slot >> _BRANCH_BITS
                rows = contexts.take(batch, axis=1) + (node + node_offset)
                rows &= len(self._weights) - 1
                target_idx = np.arange(len(batch)) * _BRANCHES + (
                    slot & (_BRANCHES - 1)
                )
                yield batch, rows, priors.take(node, axis=0), target_idx
                node_offset += len(priors)


def _combine_feature_rows(
    table: np.ndarray, rows: np.ndarray, combine: np.ufunc
) -> np.ndarray:
    """Reduce each token's feature rows with ``combine`` (sum or product)."""
    result = table.take(rows[0], axis=0)
    for feature_rows in rows[1:]:
        combine(result, table.take(feature_rows, axis=0), out=result)
    return result


def _normalize_within_nodes(priors: np.ndarray) -> np.ndarray:
    """Divide each branch's prior by the total for its node."""
    return (priors / np.maximum(priors.sum(axis=1, keepdims=True), 1e-300)).astype(
        np.float32
    )
