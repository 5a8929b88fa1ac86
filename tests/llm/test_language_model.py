from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gridpanel.llm import language_model, queries, weight_updates
from gridpanel.llm.language_model import train_language_model
from gridpanel.llm.maxent import ClassPredictor, MaxentSettings, WordPredictor
from gridpanel.llm.words import MULTIPLIERS, Words, mix64
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_documents,
)
from tests.support import assert_rows

SMALL_MODEL_SETTINGS = MaxentSettings(
    class_levels=2, table_bits=12, shortlist_words=30, phases=1
)


def hash_tokens(text: str | None) -> list[int]:
    lowered = " ".join(brute_force.words(text, lower=True))
    return [*Words(pa.array([lowered])).hashes().tolist(), 0]


def reference_trees(
    counts: Counter, total: float, settings: MaxentSettings
) -> tuple[dict, dict]:
    """Return each leaf's probability and its path of ``(table, node, branch)`` steps.

    The key ``None`` represents all unused leaves.
    """
    probs = Counter()
    for token, count in counts.items():
        probs[token % 2**settings.leaf_bits] += (count + 0.1) / total
    probs = {leaf: float(np.float32(prob)) for leaf, prob in sorted(probs.items())}
    classes, cumulative_prob = {settings.class_count - 1: [[None]]}, 0.0
    for leaf in sorted(probs, key=probs.get, reverse=True):
        classes.setdefault(int(cumulative_prob * settings.class_count), []).append(
            [leaf]
        )
        cumulative_prob += probs[leaf]
    paths, node = {}, 0
    for class_id, subtrees in classes.items():
        prefixes = [
            class_id // 8**height for height in reversed(range(settings.class_levels))
        ]
        steps = [
            (0, 8**level + prefix // 8, prefix % 8)
            for level, prefix in enumerate(prefixes)
        ]
        paths |= {leaf: list(steps) for (leaf,) in subtrees}
    while classes := {
        class_id: trees for class_id, trees in sorted(classes.items()) if len(trees) > 1
    }:
        for class_id, subtrees in classes.items():
            classes[class_id] = [
                sum(subtrees[i : i + 8], []) for i in range(0, len(subtrees), 8)
            ]
            for position, leaves in enumerate(subtrees):
                for leaf in leaves:
                    paths[leaf].append((1, node + position // 8, position % 8))
            node += len(classes[class_id])
    return probs | {None: 1 - cumulative_prob}, paths


def reference_scores(
    model, train_texts: list[str], texts: list[str | None]
) -> list[float]:
    """Score texts from the model's weights by multiplying the softmaxes along each token's path."""
    settings = model.settings
    counts = Counter(sum(map(hash_tokens, train_texts), []))
    total = counts.total() + 0.1 * (len(counts) + 1)
    leaf_probs, paths = reference_trees(counts, total, settings)
    branch_mass, scores = Counter(), []
    for leaf, path in paths.items():
        branch_mass.update(dict.fromkeys(path, leaf_probs[leaf]))
    tables = [weights for weights, _ in settings.tables(model.state)]
    for tokens in map(hash_tokens, texts):
        scores.append(0.0)
        for position, token in enumerate(tokens):
            contexts = []
            for context_hash, lags in enumerate(settings.features, start=1):
                for lag in lags:
                    context_token = (
                        tokens[position - lag] % 2**32 + 1 if lag <= position else 0
                    )
                    context_hash = (
                        context_hash * int(MULTIPLIERS[0]) + context_token
                    ) % 2**64
                contexts.append(
                    int(mix64(np.array([context_hash], np.uint64))[0]) >> 32
                )
            leaf = (
                token % 2**settings.leaf_bits
                if token % 2**settings.leaf_bits in paths
                else None
            )
            scores[-1] += math.log10((counts[token] + 0.1) / total / leaf_probs[leaf])
            for table, node, branch in paths[leaf]:
                rows = [
                    tables[table][(context + node) % 2**settings.table_bits]
                    for context in contexts
                ]
                odds = [
                    branch_mass[table, node, n] * math.exp(sum(rows)[n])
                    for n in range(8)
                ]
                scores[-1] += math.log10(odds[branch] / sum(odds))
    return scores


def test_scores_match_reference_implementation(spark):
    train_texts = list(map(generate_prose, range(40)))
    texts = [*EDGE_CASE_TEXTS, generate_prose(3), generate_prose(99, 300)]
    settings = replace(SMALL_MODEL_SETTINGS, leaf_bits=11)
    model = train_language_model(documents(spark, enumerate(train_texts)), settings)
    rows = sorted(model.score(documents(spark, enumerate(texts))).collect())
    assert [row.score for row in rows] == pytest.approx(
        reference_scores(model, train_texts, texts), 1e-5
    )


def test_model_beats_exact_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = queries.lm_scoring(spark, data_dir).collect()
    assert_rows(
        [row[:6] for row in rows],
        brute_force.unigram_scores(read_sample_documents(data_dir)),
    )
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.05 * sum(row.n_tokens for row in held_out)


def test_unigram_scores_are_exact_outside_shortlist_and_for_edge_cases(spark):
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(0, 60_000),
                *map(generate_prose, range(1, 30)),
            ]
        )
    )
    expected = brute_force.unigram_scores(docs)
    train_docs = [doc for doc, (_, held_out, *_) in zip(docs, expected) if not held_out]
    model = train_language_model(documents(spark, train_docs), SMALL_MODEL_SETTINGS)
    scores = [
        (doc_id, n_tokens, n_known, base)
        for doc_id, _, n_tokens, n_known, _, base in expected
    ]
    scored_df = model.score(documents(spark, [*docs, docs[3], (None, docs[3][1])]))
    assert_rows(scored_df.drop("score"), [*scores, scores[3], (None, *scores[3][1:])])


def test_empty_training_set_gives_zero_log_probability(spark):
    model = train_language_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    assert_rows(model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])


def test_context_distinguishes_words_within_a_class(spark):
    text = " ".join(f"word{n}" for n in range(200))
    eight_class_settings = MaxentSettings(
        class_levels=1, table_bits=14, phases=1, shortlist_words=1
    )
    model = train_language_model(
        documents(spark, enumerate([text] * 600)), eight_class_settings
    )
    row = model.score(documents(spark, [(1, text)])).first()
    # Perfect class prediction alone would raise a token's probability by at most a factor of eight.
    assert 10 ** ((row.score - row.base_score) / row.n_tokens) > 50


def test_parallel_training_preserves_single_task_gain(spark, data_dir, monkeypatch):
    monkeypatch.setattr(weight_updates, "FAN_IN", 3)
    docs_df = queries.read_documents(spark, data_dir)

    def compute_held_out_gain(n_tasks: int) -> float:
        settings = MaxentSettings(least_tasks=n_tasks, phases=2)
        model = train_language_model(docs_df.filter("doc_id % 10 > 0"), settings)
        scored_df = model.score(docs_df.filter("doc_id % 10 = 0"))
        return scored_df.selectExpr("sum(score - base_score)").first()[0]

    assert compute_held_out_gain(8) > 0.95 * compute_held_out_gain(1) > 0


def test_trains_on_each_token_once_regardless_of_partitioning_and_shortlist(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_PIECE_TOKENS", 50)
    docs_df = documents(spark, enumerate(map(generate_prose, range(40))))
    first = train_language_model(docs_df.coalesce(1), SMALL_MODEL_SETTINGS)
    second = train_language_model(
        docs_df.repartition(8), replace(SMALL_MODEL_SETTINGS, shortlist_words=5000)
    )
    (_, update_counts), _ = SMALL_MODEL_SETTINGS.tables(first.state)
    assert (
        update_counts.sum()
        == 40
        * 121
        * len(SMALL_MODEL_SETTINGS.features)
        * SMALL_MODEL_SETTINGS.class_levels
    )
    scores = [
        [row.score for row in sorted(model.score(docs_df).collect())]
        for model in (first, second)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


def test_word_probabilities_sum_to_one_within_each_class():
    rng = np.random.default_rng(5)
    classes = rng.permutation(np.repeat([0, 2, 3, 4, 7], [1, 2, 8, 9, 130]))
    priors = rng.dirichlet(np.ones(len(classes)))
    predictor = WordPredictor(
        SMALL_MODEL_SETTINGS, classes, priors, SMALL_MODEL_SETTINGS.initial_state()
    )
    words = np.tile(np.arange(len(classes)), 100)
    contexts = predictor.contexts(words + 1, np.arange(len(words)))
    predictor.learn(contexts, words)
    gains = predictor.log10_gains(
        contexts[:, [9] * len(classes)], np.arange(len(classes))
    )
    assert gains.std() > 0.01
    assert np.bincount(classes, priors * 10**gains) == pytest.approx(
        np.bincount(classes, priors), rel=1e-5
    )


@pytest.mark.parametrize("gap", [1, 2])
def test_skip_gram_feature_learns_nonadjacent_dependency_and_probabilities_sum_to_one(
    gap,
):
    rng = random.Random(4)
    texts = [
        [first, *rng.choices(range(16), k=gap), first] for first in [*range(16)] * 2000
    ]
    tokens = np.ravel(texts)
    position = np.tile(range(gap + 2), len(texts))
    priors = (
        np.bincount(np.arange(16) * 4, minlength=SMALL_MODEL_SETTINGS.class_count) / 16
    )
    predictor = ClassPredictor(
        SMALL_MODEL_SETTINGS, priors, SMALL_MODEL_SETTINGS.initial_state()
    )
    contexts = predictor.contexts(tokens + 1, position)
    predictor.learn(contexts, tokens * 4)
    probs = 10 ** predictor.log10_gains(contexts, tokens * 4) / 16
    assert (
        probs[position == gap + 1].mean() > 0.5 and probs[position == 1].mean() < 0.08
    )
    class_gains = (
        predictor.log10_gains(contexts[:, :50], np.full(50, n * 4)) for n in range(16)
    )
    assert sum(10**gains / 16 for gains in class_gains) == pytest.approx(
        np.ones(50), rel=1e-5
    )
