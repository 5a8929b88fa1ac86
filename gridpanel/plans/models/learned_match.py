"""Match substation codes to station names with a logistic regression model.

Codes truncate names, drop vowels and add asset tags such as ``K47``. The model is trained on
manually labelled codes and learns a weight for each similarity feature.

Every station is a candidate for every code. Likely candidates are scored first. The rest are pruned
only when an upper bound on their log-odds proves that they cannot be the best match.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.similarity import weighted_score
from gridpanel.functions.text import normalize_text
from gridpanel.operators.logistic import (
    INTERCEPT,
    fit_logistic,
    log_odds,
    read_weights,
    weights_table,
)
from gridpanel.operators.reshape import union_by_name
from gridpanel.operators.similarity_join import NameIndex
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.plans.outages.cleaning import read_cleaned_outages
from gridpanel.plans.substations.matching import read_stations
from gridpanel.sources.tables import read_table
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import Lookup, materialize

logger = logging.getLogger(__name__)

_ASSET_TAG_PATTERN = r"(?<![a-z])[a-z]{0,2}\d+[a-z]{0,2}(?![a-z])"
_L2_PENALTY = 1e-2
_ROUNDING_TOLERANCE = 1e-9

# Fall back to ranking by name similarity when there are no labelled matches to train on.
_DEFAULT_WEIGHTS = {INTERCEPT: -8.0, "similarity": 10.0}


def _common_prefix_length_sql(a: str, b: str) -> str:
    """Return SQL for the length of the longest common prefix of two strings."""
    return f"size(filter(sequence(0, length({a})), n -> startswith({b}, left({a}, n)))) - 1"


def _subsequence_length_sql(code: str, name: str) -> str:
    """Return SQL for the length of the longest code prefix that is a subsequence of the name."""
    merge_sql = f"(found, letter) -> found + int(letter != '' AND substr({code}, found + 1, 1) = letter)"
    return f"aggregate(split({name}, ''), 0, {merge_sql})"


def _length_ratio_sql(count_sql: str, column: str) -> str:
    return f"({count_sql}) / greatest(length({column}), 1)"


# *_stem columns hold only letters, with asset tags removed; *_bones also drop non-initial vowels.
FEATURES = {
    "similarity": "score / 100",
    "same_stem": "double(code_stem = name_stem AND code_stem != '')",
    "stem_start": _length_ratio_sql(
        _common_prefix_length_sql("code_stem", "name_stem"), "code_stem"
    ),
    "bones_start": _length_ratio_sql(
        _common_prefix_length_sql("code_bones", "name_bones"), "code_bones"
    ),
    "bones_covered": _length_ratio_sql(
        _subsequence_length_sql("code_bones", "name_bones"), "name_bones"
    ),
    "in_order": _length_ratio_sql(
        _subsequence_length_sql("code_stem", "name_stem"), "code_stem"
    ),
    "all_in_order": f"double({_subsequence_length_sql('code_stem', 'name_stem')} = length(code_stem))",
    "name_length": "log1p(length(name_stem))",
}

# Features in [0, 1] that can be non-zero even when the stems start with different letters.
_SUBSEQUENCE_FEATURES = ("bones_covered", "in_order", "all_in_order")


def learned_substation_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Predict the station and region for each substation code, with a confidence from 0 to 1.

    Writes the weights to ``match_model`` and the evaluation result to ``holdout_accuracy``.
    Holdout labels are used only for evaluation.
    """
    output = OutputFolder(spark, output_dir)
    labels = read_table(spark, data_dir, "checked_substations")
    codes = materialize(
        read_cleaned_outages(spark, data_dir, period)
        .selectExpr("substationid", "true AS in_use")
        .union(labels.selectExpr("substationid", "false"))
        .groupBy("substationid")
        .agg(F.expr("bool_or(in_use) AS in_use"))
    )
    stations = read_stations(spark, data_dir)
    candidates = materialize(build_candidate_pairs(codes, stations))
    training_pairs = build_training_pairs(
        candidates, labels.filter("NOT is_holdout"), stations
    )
    model = weights_table(spark, fit_match_model(training_pairs))
    weights = read_weights(output.write("match_model", model))
    matches = materialize(
        select_best_matches(
            expand_candidate_pairs(candidates, stations, weights), weights
        )
    )
    accuracy = output.write(
        "holdout_accuracy",
        _compute_holdout_accuracy(matches, labels.filter("is_holdout")),
    )
    logger.info("on held-out substation codes: %s", accuracy.first().asDict())
    return matches.join(codes.filter("in_use"), "substationid", "left_semi")


def build_candidate_pairs(codes: DataFrame, stations: NameIndex) -> DataFrame:
    """Build the initial candidate pairs and compute their ``FEATURES``.

    Each code is paired with its most similar station and all stations with the same stem initial.
    """
    codes = codes.select("substationid")
    station_lookup = Lookup(
        stations.candidates.withColumn("initial", _stem("station_name").substr(1, 1))
    )
    codes_with_initial = codes.withColumn("initial", _stem("substationid").substr(1, 1))
    same_initial_pairs = codes_with_initial.filter("initial != ''").join(
        station_lookup.join_side, "initial"
    )
    return _compute_pair_features(
        same_initial_pairs, stations.best_matches(codes, "substationid")
    )


def build_training_pairs(
    candidates: DataFrame, labels: DataFrame, stations: NameIndex
) -> DataFrame:
    """Pair each labelled code with its true station and candidates; ``is_true`` is the label."""
    ground_truth = labels.selectExpr("substationid", "station_no AS true_station_no")
    pairs = candidates.union(
        _compute_pair_features(labels.join(stations.candidates, "station_no"))
    )
    labelled = pairs.join(ground_truth, "substationid").distinct()
    return materialize(
        labelled.selectExpr(*FEATURES, "station_no = true_station_no AS is_true")
    )


def expand_candidate_pairs(
    candidates: DataFrame, stations: NameIndex, weights: Mapping[str, float]
) -> DataFrame:
    """Add every pair that could reach the log-odds of its code's best initial candidate.

    Any other station has no common prefix with the code and is no more similar than the initial
    candidates. Its upper bound assumes the most favourable subsequence features and name length.
    The remaining gap gives a minimum similarity, and the index finds all stations that meet it.
    """
    max_stem_length = stations.candidates.select(
        F.max(F.length(_stem("station_name")))
    ).first()[0]
    feature_maxima = dict.fromkeys(_SUBSEQUENCE_FEATURES, 1.0) | {
        "name_length": math.log1p(max_stem_length or 0)
    }
    max_contributions = (
        max(weights.get(name, 0) * value, 0) for name, value in feature_maxima.items()
    )
    max_base_log_odds = weights[INTERCEPT] + sum(max_contributions)
    score_weight = max(weights.get("similarity", 0.0), 0.0) / 100
    codes_to_expand = (
        candidates.groupBy("substationid")
        .agg(
            (F.max(log_odds(weights)) - max_base_log_odds - _ROUNDING_TOLERANCE).alias(
                "lacking"
            ),
            F.expr("100 * max(similarity) AS best_score"),
        )
        .filter(F.col("lacking") <= score_weight * F.col("best_score"))
    )
    min_score = F.when(
        F.col("lacking") > 0, F.try_divide("lacking", F.lit(score_weight))
    ).otherwise(0)
    extra_candidates = stations.matches_reaching(
        codes_to_expand, "substationid", min_score
    )
    return candidates.union(_compute_pair_features(extra_candidates)).distinct()


def fit_match_model(training_pairs: DataFrame) -> dict[str, float]:
    """Fit logistic weights on materialized pairs, or return the defaults if a class is missing."""
    if training_pairs.selectExpr("bool_or(is_true) AND NOT bool_and(is_true)").first()[
        0
    ]:
        return fit_logistic(training_pairs, list(FEATURES), "is_true", _L2_PENALTY)
    return dict(_DEFAULT_WEIGHTS)


def select_best_matches(pairs: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Select the highest-scoring candidate for each code.

    ``confidence`` is its odds normalized over all candidates and the no-match outcome.
    """
    return (
        pairs.withColumn("odds", F.exp(log_odds(weights)))
        .groupBy("substationid")
        .agg(
            F.expr("min(struct(-odds, station_no, regionid)) AS best"),
            F.expr("round(max(odds) / (1 + sum(odds)), 6) AS confidence"),
        )
        .select("substationid", "best.station_no", "best.regionid", "confidence")
    )


def _compute_pair_features(*pair_dfs: DataFrame) -> DataFrame:
    """Union and deduplicate code-station pairs, then compute their ``FEATURES``."""
    key_columns = ("substationid", "station_no", "regionid")
    return (
        union_by_name(df.select(*key_columns, "station_name") for df in pair_dfs)
        .distinct()
        .select(
            "*",
            *_normalized_name_columns("substationid", "code"),
            *_normalized_name_columns("station_name", "name"),
        )
        .withColumn("score", weighted_score("code_text", "name_text"))
        .selectExpr(
            *key_columns, *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        )
    )


def _stem(column: str) -> Column:
    return F.coalesce(
        F.regexp_replace(F.lower(column), f"{_ASSET_TAG_PATTERN}|[^a-z]", ""), F.lit("")
    )


def _normalized_name_columns(column: str, prefix: str) -> list[Column]:
    stem = _stem(column)
    return [
        normalize_text(column).alias(f"{prefix}_text"),
        stem.alias(f"{prefix}_stem"),
        F.regexp_replace(stem, "(?<=.)[aeiou]", "").alias(f"{prefix}_bones"),
    ]


def _compute_holdout_accuracy(matches: DataFrame, holdout: DataFrame) -> DataFrame:
    predictions = matches.selectExpr("substationid", "station_no AS chosen_no")
    return holdout.join(predictions, "substationid", "left").selectExpr(
        "count(*) AS code_count", "avg(int(chosen_no <=> station_no)) AS accuracy"
    )
