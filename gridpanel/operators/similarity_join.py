"""Exact top-k similarity join on names, using equi-joins instead of scoring every pair.

1. Score names that share a trigram. This gives each row a threshold (``_floor``): a lower bound
   on the scores of its top matches.
2. To reach the threshold, a candidate of a given length must share enough characters, and so must
   share one of the row's few rarest characters. Joining on character and length finds all such
   candidates. This is the prefix filter of Xiao, Wang, Lin and Shang (2009).
3. Score and rank the candidates whose character overlap could reach the threshold.

Nothing is capped or sampled: a pair is pruned only when a bound proves it cannot be a top match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.similarity import WEIGHTED, Scorer
from gridpanel.functions.text import normalize_text
from gridpanel.storage.scratch import materialize

# Characters in normalised names, from most to least frequent. The order only affects performance.
_ALPHABET = "eaoitnrsludchmpgbfywkvjzxq0123456789"

# Sentinel join token for names with no shared characters, used to fill ranks that score 0.
_NO_CHARACTER = -1


class NameIndex:
    """Reusable index of candidate rows, materialized once with precomputed join columns.

    Names are compared after ``normalize_text``, and ties are broken by the lowest ``tie_order``.
    Query rows must be distinct and must not share any column names with the candidates.
    """

    def __init__(self, candidates_df: DataFrame, name_col: str, tie_order: str):
        tokenized_df = candidates_df.withColumn(
            "_target", normalize_text(name_col)
        ).selectExpr(
            "*", "length(_target) AS _length", f"{_tokens_sql('_target')} AS _has"
        )
        self._stored = materialize(
            tokenized_df.selectExpr("*", f"{_signature_sql('_has')} AS _has_bits")
        )
        self._lengths = self._stored.selectExpr("collect_set(_length)").first()[0] or [
            0
        ]
        self._columns = candidates_df.columns
        self._tie_order = tie_order

    @property
    def candidates(self) -> DataFrame:
        return self._stored.select(*self._columns)

    def best_matches(
        self, df: DataFrame, name_col: str, scorer: Scorer = WEIGHTED, top: int = 1
    ) -> DataFrame:
        """Return each row's ``top`` candidates with ``match_score`` and ``match_rank``.

        No minimum score is applied.
        """
        probes_df = self._floors(_build_probes(df, name_col), scorer, top)
        scored_df = self._score_possible(probes_df, scorer, top)
        return _rank_top_matches(
            scored_df, df.columns, f"match_score DESC, `{self._tie_order}`", top
        )

    def strong_matches(
        self, df: DataFrame, name_col: str, min_score: int, scorer: Scorer = WEIGHTED
    ) -> DataFrame:
        """Return the best match for each row whose highest score is at least ``min_score``.

        A high fixed threshold needs no trigram pass and prunes most pairs. An exact name match
        always ranks first.
        """
        probes_df = _build_probes(df, name_col).withColumn("_floor", F.lit(min_score))
        order_by = f"match_score DESC, _probe != _target, `{self._tie_order}`"
        best_df = _rank_top_matches(
            self._score_possible(probes_df, scorer, 1), df.columns, order_by, 1
        )
        return best_df.filter(f"match_score >= {min_score:d}")

    def matches_reaching(
        self, df: DataFrame, name_col: str, min_score: Column, scorer: Scorer = WEIGHTED
    ) -> DataFrame:
        """Return all candidates whose ``match_score`` is at least the per-row ``min_score``."""
        probes_df = _build_probes(df, name_col).withColumn("_floor", min_score)
        scored_df = self._score_possible(probes_df, scorer, top=None).filter(
            "match_score >= _floor"
        )
        return scored_df.drop("_probe", "_floor", "_target")

    def _floors(self, probes_df: DataFrame, scorer: Scorer, top: int) -> DataFrame:
        """Add ``_floor``: the ``top``-th best distinct score among names that share a trigram."""
        trigrams_df = self._stored.selectExpr("_target", _trigrams_sql("_target"))
        joined_df = probes_df.selectExpr("*", _trigrams_sql("_probe")).join(
            trigrams_df, "_trigram", "left"
        )
        pairs_df = joined_df.drop("_trigram").distinct()
        scored_df = pairs_df.withColumn("_score", scorer.score("_probe", "_target"))
        scores_desc = "sort_array(collect_set(_score), false)"
        kth_score = f"get({scores_desc}, {top - 1})" if top > 1 else "max(_score)"
        by_probe = _repartition_across_cores(scored_df, probes_df.columns).groupBy(
            *probes_df.columns
        )
        return by_probe.agg(F.expr(f"coalesce({kth_score}, 0) AS _floor"))

    def _score_possible(
        self, probes_df: DataFrame, scorer: Scorer, top: int | None
    ) -> DataFrame:
        """Deduplicate and score the pairs whose upper bound meets the probe's threshold."""

        def can_reach_threshold(overlap: str) -> str:
            max_score = scorer.ceiling(
                overlap, "least(_size, _length)", "greatest(_size, _length)"
            )
            return f"{max_score} >= _floor"

        prefix_tokens_df = (
            probes_df.selectExpr(
                "*", "length(_probe) AS _size", f"{_tokens_sql('_probe')} AS _wants"
            )
            .selectExpr("*", f"{_signature_sql('_wants')} AS _wants_bits")
            .selectExpr(
                "*", f"explode(array({', '.join(map(str, self._lengths))})) AS _length"
            )
            .selectExpr(
                "*", f"posexplode(_wants || array({_NO_CHARACTER})) AS (_rarer, _token)"
            )
            .filter(can_reach_threshold("least(_size - _rarer, _length)"))
        )
        fallback_df = (
            self._stored.orderBy(self._tie_order).limit(top) if top else self._stored
        )
        inverted_index_df = self._stored.selectExpr(
            "*", "explode(_has) AS _token"
        ).union(fallback_df.selectExpr("*", f"{_NO_CHARACTER} AS _token"))
        # Tokens that collide on a signature bit go uncounted, so assume they could all be shared.
        collisions = (
            "least(_size - bit_count(_wants_bits), _length - bit_count(_has_bits))"
        )
        return (
            prefix_tokens_df.join(inverted_index_df, ["_token", "_length"])
            .filter(
                can_reach_threshold(
                    f"(bit_count(_wants_bits & _has_bits) + {collisions})"
                )
            )
            .selectExpr(*probes_df.columns, *self._columns, "_target")
            .distinct()
            .withColumn("match_score", scorer.score("_probe", "_target"))
        )


def _build_probes(df: DataFrame, name_col: str) -> DataFrame:
    probes_df = df.withColumn("_probe", normalize_text(name_col))
    return _repartition_across_cores(probes_df, probes_df.columns)


def _repartition_across_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all cores, as AQE gives small but CPU-heavy inputs too few tasks."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _rank_top_matches(
    df: DataFrame, keys: Sequence[str], order_by: str, top: int
) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    ranked_df = df.selectExpr(
        "* EXCEPT (_probe, _floor, _target)", f"{rank} AS match_rank"
    )
    return ranked_df.filter(f"match_rank <= {top:d}")


def _trigrams_sql(text: str) -> str:
    """Build SQL that explodes text into one row per distinct trigram.

    Padding creates trigrams for the one- and two-character prefixes.
    """
    trigrams = f"regexp_extract_all(concat('^^', {text}, '$'), '(?=(...))', 1)"
    return f"explode(array_distinct({trigrams})) AS _trigram"


def _tokens_sql(text: str) -> str:
    """Build SQL that encodes characters as integer tokens, rarest first.

    Each occurrence of a repeated character gets a distinct token.
    """
    ranked_chars = f"""transform(
        regexp_extract_all({text}, '.', 0),
        (letter, place) -> struct(
            instr('{_ALPHABET}', letter) - 1 AS rarity,
            place - length(replace(left({text}, place), letter)) AS repeats
        )
    )"""
    token = f"letter.rarity + {len(_ALPHABET)} * letter.repeats"
    return f"transform(sort_array({ranked_chars}, false), letter -> {token})"


def _signature_sql(tokens: str) -> str:
    """Build SQL for a 64-bit bitmap signature with one bit set per token."""
    return f"aggregate({tokens}, 0L, (bits, token) -> bits | shiftleft(1L, token % 64))"
