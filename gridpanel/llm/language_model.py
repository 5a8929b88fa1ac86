"""Score documents with a hashed maximum-entropy language model trained on the cluster.

A token's probability is P(class | context) * P(word | class, context); see ``maxent``. Words are
hashed both as context features and as targets, so the vocabulary needs no size limit. Words that
collide in a leaf split its probability by their smoothed counts, which stay in a DataFrame and are
joined in. Classes are frequency bins of leaves. All per-task state has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridpanel.llm.arrays import (
    as_blobs,
    to_list_array,
    lengths_to_offsets,
    enumerate_segments,
    from_blobs,
    find_run_offsets,
    slice_batch,
    slice_text_batches,
)
from gridpanel.llm.expressions import id_and_text
from gridpanel.llm.maxent import (
    ClassPredictor,
    MaxentSettings,
    WordPredictor,
    cache_aligned_copy,
)
from gridpanel.llm.weight_updates import UPDATES_SCHEMA, apply_updates, compute_updates
from gridpanel.llm.words import Words
from gridpanel.storage.files import OwnedFolder
from gridpanel.storage.scratch import materialize, create_scratch_folder

# Additive smoothing, applied to every known token and to one shared out-of-vocabulary token.
SMOOTHING = 0.1
DEFAULT_SETTINGS = MaxentSettings()

_END_OF_TEXT = 0
_MIN_PROBABILITY = 1e-20
_COUNT_BATCH_TOKENS = 3_000_000
_COUNTS_PER_ROW = 256
_TOKENS_PER_TRAINING_TASK = 300_000
# Long texts are distributed to the training tasks in chunks of this many tokens.
_PIECE_TOKENS = 1 << 14
# To bound the sort, only words with frequency at least 1 / (this * shortlist size) are ranked.
_SHORTLIST_SLACK = 32

# Each row holds either a chunk of a text or a slice of a task's partial token counts.
_TOKEN_COUNT_TYPE = pa.struct({"token": pa.int64(), "count": pa.int64()})
_TOKENISED_ARROW_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "lead": pa.int32(),
        "codes": pa.binary(),
        "counts": pa.list_(_TOKEN_COUNT_TYPE),
    }
)
_TOKENISED_SPARK_SCHEMA = from_arrow_schema(_TOKENISED_ARROW_SCHEMA)
_COUNTS_PARTITION = "phase=-1"
_SCORED_SCHEMA = "doc_id long, n_tokens long, listed_score double, context_gain double, unlisted array<long>"


class _Leaves(NamedTuple):
    """The leaves (hash buckets) of known words, sorted by descending total word probability."""

    numbers: np.ndarray
    chances: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Tokens are ASCII-lowercased words, identified by a 64-bit hash."""

    settings: MaxentSettings
    train_tokens: int
    smoothed_tokens: float
    vocabulary: DataFrame
    shortlist: Broadcast
    leaves: Broadcast
    state: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row.

        ``score`` is the log10 probability of the words plus one end token. ``base_score`` is the
        same under the smoothed unigram model. ``n_known`` counts the tokens seen in training.

        Null text is treated as empty, so only the end token is scored. Each row is scored in full
        and independently, even if its id is null or duplicated. Other columns are ignored, and
        empty input returns no rows.
        """
        settings = self.settings
        shortlist = self.shortlist
        leaves = self.leaves
        state = docs.sparkSession.sparkContext.broadcast(self.state)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _TaskModel(settings, leaves.value, state.value).score(
                batches, *shortlist.value
            )

        scored = docs.select(*id_and_text()).mapInArrow(score_partition, _SCORED_SCHEMA)
        rows = materialize(scored.withColumn("row_no", F.monotonically_increasing_id()))
        # Tokens outside the shortlist are first scored as unknown. The join corrects known ones.
        rare_gains = (
            rows.select("row_no", F.explode("unlisted").alias("token"))
            .join(self.vocabulary, "token")
            .groupBy("row_no")
            .agg(
                F.expr("count(*) AS rare_tokens"),
                F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("rare_gain"),
            )
        )
        num_unlisted = F.size("unlisted")
        floor_score = F.col("listed_score") + num_unlisted * math.log10(
            SMOOTHING / self.smoothed_tokens
        )
        partial_scores = rows.withColumns(
            {"listed": F.col("n_tokens") - num_unlisted, "floor": floor_score}
        )
        return partial_scores.join(rare_gains, "row_no", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "listed + zeroifnull(rare_tokens) AS n_known",
            "floor + zeroifnull(rare_gain) AS base_score",
            "floor + zeroifnull(rare_gain) + context_gain AS score",
        )


def train_language_model(
    docs: DataFrame, settings: MaxentSettings = DEFAULT_SETTINGS
) -> LanguageModel:
    """Build the vocabulary and train the weights in a single pass over the documents.

    In each phase, every task runs gradient steps on its partition, starting from the current
    weights, and ``weight_updates`` merges the results. Training data is partitioned and ordered by
    hash, so the model does not depend on the input partitioning. Duplicate rows are counted, and
    frequency ties between leaves are broken by leaf id. A model trained on empty input gives every
    text probability 1.
    """
    folder = _store_tokens(docs, settings)
    counts = (
        (folder / _COUNTS_PARTITION)
        .read_parquet(_TOKENISED_SPARK_SCHEMA)
        .select(F.inline("counts"))
    )
    vocabulary = materialize(counts.groupBy("token").agg(F.sum("count").alias("count")))
    folder.remove(_COUNTS_PARTITION)
    train_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    smoothed_tokens = train_tokens + SMOOTHING * (vocab_size + 1)
    min_count = train_tokens / _SHORTLIST_SLACK / settings.shortlist_words
    top_tokens = (
        vocabulary.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "token")
        .limit(settings.shortlist_words)
        .toArrow()
    )
    probs = (top_tokens["count"].to_numpy() + SMOOTHING) / smoothed_tokens
    sc = docs.sparkSession.sparkContext
    shortlist = sc.broadcast((top_tokens["token"].to_numpy(), probs))

    leaves = sc.broadcast(_rank_leaves(vocabulary, smoothed_tokens, settings))
    state = _train_weights(folder, train_tokens, leaves, settings)
    return LanguageModel(
        settings, train_tokens, smoothed_tokens, vocabulary, shortlist, leaves, state
    )


def _store_tokens(docs: DataFrame, settings: MaxentSettings) -> OwnedFolder:
    """Tokenise in one scan, writing a partition of chunks per phase and one of partial counts."""
    tokenise = partial(_tokenise, reach=max(map(max, settings.features)))
    rows = docs.select(*id_and_text()).mapInArrow(tokenise, _TOKENISED_SPARK_SCHEMA)
    phase = F.expr(f"IF(counts IS NULL, pmod(key, {settings.phases:d}), -1)")
    keyed = rows.withColumn("key", F.xxhash64("key", "codes")).withColumn(
        "phase", phase
    )
    folder = create_scratch_folder(docs.sparkSession)
    keyed.write.parquet(folder.path, "append", partitionBy="phase")
    (folder / _COUNTS_PARTITION).make_folder()
    return folder


def _rank_leaves(
    vocabulary: DataFrame, smoothed_tokens: float, settings: MaxentSettings
) -> _Leaves:
    leaf = (
        F.col("token")
        .bitwiseAND((1 << settings.leaf_bits) - 1)
        .cast("int")
        .alias("leaf")
    )
    prob = (
        ((F.sum("count") + SMOOTHING * F.count("*")) / smoothed_tokens)
        .cast("float")
        .alias("chance")
    )
    leaf_ids, probs = map(
        np.asarray, vocabulary.groupBy(leaf).agg(prob).toArrow().columns
    )
    order = np.lexsort((leaf_ids, -probs))
    return _Leaves(leaf_ids[order], probs[order])


def _train_weights(
    folder: OwnedFolder, tokens: int, leaves: Broadcast, settings: MaxentSettings
) -> np.ndarray:
    """Train phase by phase, distributing each phase's chunks across fixed-size tasks."""
    num_tasks = max(
        tokens // (settings.phases * settings.tokens_per_task), settings.least_tasks
    )
    # Every task emits updates however small its input, so the task count scales only with tokens.
    partition_id = F.pmod(F.hash("key"), F.lit(num_tasks))
    # The first half is the class predictor's state, and the second is the word predictor's.
    state = np.tile(settings.initial_state(), 2)
    for phase_dir in folder.partitions("phase").values():
        chunks = (
            (folder / phase_dir).read_parquet(_TOKENISED_SPARK_SCHEMA).drop("counts")
        )
        start_state = folder.spark.sparkContext.broadcast(state)
        train = partial(
            _train_partition, settings=settings, leaves=leaves, start=start_state
        )
        partitioned = chunks.repartitionById(
            num_tasks, partition_id
        ).sortWithinPartitions("key")
        state = apply_updates(
            state, partitioned.mapInArrow(train, UPDATES_SCHEMA), num_tasks, settings
        )
        start_state.destroy()
        folder.remove(phase_dir)
    return state


def _tokenise(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    buffer = []

    def flush_counts() -> pa.RecordBatch:
        tokens = np.concatenate(buffer)
        buffer.clear()
        tokens.sort()
        offsets = find_run_offsets(tokens)
        counts = pa.StructArray.from_arrays(
            [tokens[offsets[:-1]], np.diff(offsets)], type=_TOKEN_COUNT_TYPE
        )
        count_lists = to_list_array(
            counts, find_run_offsets(np.arange(len(counts)) // _COUNTS_PER_ROW)
        )
        return _to_tokenised_batch(len(count_lists), counts=count_lists)

    for batch in slice_text_batches(batches):
        tokens, lengths = _extract_tokens(batch)
        yield _pieces(batch["doc_id"], tokens.astype(np.uint32), lengths, reach)
        buffer.append(tokens)
        if sum(map(len, buffer)) >= _COUNT_BATCH_TOKENS:
            yield flush_counts()
    if buffer:
        yield flush_counts()


def _pieces(
    ids: pa.Array, codes: np.ndarray, counts: np.ndarray, reach: int
) -> pa.RecordBatch:
    """Split each text's token codes into chunks.

    The first ``lead`` codes of a chunk overlap the previous chunk and serve only as context.
    """
    doc_idx, chunk_no = enumerate_segments(-(-counts // _PIECE_TOKENS))
    start = chunk_no * _PIECE_TOKENS
    overlap = np.minimum(start, reach)
    lengths = np.minimum(counts[doc_idx] - start, _PIECE_TOKENS) + overlap
    chunk_idx, overlap_pos = enumerate_segments(overlap)
    splits = (lengths_to_offsets(counts)[doc_idx] + start)[chunk_idx]
    chunks = as_blobs(
        np.insert(codes, splits, codes[splits - overlap[chunk_idx] + overlap_pos]),
        lengths_to_offsets(lengths),
    )
    return _to_tokenised_batch(
        len(doc_idx), key=ids.take(doc_idx), lead=overlap.astype(np.int32), codes=chunks
    )


def _to_tokenised_batch(rows: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(rows, field.type) for field in _TOKENISED_ARROW_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_TOKENISED_ARROW_SCHEMA)


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    settings: MaxentSettings,
    leaves: Broadcast,
    start: Broadcast,
) -> Iterator[pa.RecordBatch]:
    state = cache_aligned_copy(start.value)
    _TaskModel(settings, leaves.value, state).learn(batches)
    return compute_updates(start.value, state, settings)


def _extract_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    words = Words(pc.ascii_lower(batch["text"]))
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT)
    return tokens, words.counts + 1


class _TaskModel:
    """Executor-side model that identifies each token by its *code*, the low 32 bits of its hash.

    Outcome ids number the occupied leaves from 1, by descending probability. Outcome 0 represents
    all other leaves.
    """

    def __init__(self, settings: MaxentSettings, leaves: _Leaves, state: np.ndarray):
        self._outcomes = np.zeros(1 << settings.leaf_bits, np.int32)
        self._outcomes[leaves.numbers] = np.arange(1, len(leaves.numbers) + 1)
        leaf_probs = leaves.chances.astype(float)
        frequency_bins = (np.cumsum(leaf_probs) - leaf_probs) * settings.class_count
        last_class = settings.class_count - 1
        self._classes = np.minimum(
            np.append(last_class, frequency_bins), last_class
        ).astype(np.int64)
        priors = np.append(max(1 - leaf_probs.sum(), _MIN_PROBABILITY), leaf_probs)
        class_state, word_state = np.split(state, 2)
        class_priors = np.bincount(self._classes, priors)
        self._of_class = ClassPredictor(settings, class_priors, class_state)
        self._of_word = WordPredictor(settings, self._classes, priors, word_state)

    def learn(self, batches: Iterator[pa.RecordBatch]) -> None:
        def count_tokens(chunks: pa.RecordBatch) -> np.ndarray:
            return pc.binary_length(chunks["codes"]).to_numpy() // 4

        for batch in batches:
            for chunks in slice_batch(
                batch, count_tokens(batch), _TOKENS_PER_TRAINING_TASK
            ):
                chunk_idx, position = enumerate_segments(count_tokens(chunks))
                codes = from_blobs(chunks["codes"], np.uint32)
                contexts, outcomes = self._examples(codes, position)
                is_target = position >= chunks["lead"].to_numpy()[chunk_idx]
                contexts = contexts.compress(is_target, axis=1)
                outcomes = outcomes[is_target]
                self._of_class.learn(contexts, self._classes[outcomes])
                self._of_word.learn(contexts, outcomes)

    def score(
        self, batches: Iterator[pa.RecordBatch], listed: np.ndarray, probs: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        shortlist = pd.Index(listed)
        log10_probs = np.append(np.log10(probs), 0.0)
        for batch in slice_text_batches(batches):
            tokens, counts = _extract_tokens(batch)
            _, position = enumerate_segments(counts)
            contexts, outcomes = self._examples(tokens.astype(np.uint32), position)
            gains = self._of_class.log10_gains(contexts, self._classes[outcomes])
            gains += self._of_word.log10_gains(contexts, outcomes)
            shortlist_idx = shortlist.get_indexer(tokens)
            offsets = lengths_to_offsets(counts)
            unlisted_idx = np.flatnonzero(shortlist_idx < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": counts,
                    "listed_score": np.add.reduceat(
                        log10_probs[shortlist_idx], offsets[:-1]
                    ),
                    "context_gain": np.add.reduceat(gains, offsets[:-1]),
                    "unlisted": to_list_array(
                        tokens[unlisted_idx], np.searchsorted(unlisted_idx, offsets)
                    ),
                }
            )

    def _examples(
        self, codes: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        contexts = self._of_class.contexts(codes.astype(np.int64) + 1, position)
        return contexts, self._outcomes[codes & (len(self._outcomes) - 1)]
