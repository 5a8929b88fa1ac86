"""Validate approximate and model-based jobs against exact results, brute force or holdout data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gridpanel import jobs
from gridpanel.operators.similarity_join import NameIndex
from gridpanel.plans.models.learned_match import (
    select_best_matches,
    expand_candidate_pairs,
    fit_match_model,
    build_candidate_pairs,
    build_training_pairs,
)
from gridpanel.plans.models.price_spikes import fit_spike_model, score_intervals
from gridpanel.plans.study.features import LAGGED_WEATHER
from gridpanel.storage.scratch import materialize
from tests.support import assert_rows, parse_ts, query_expected, make_df


def read(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = {
        label: counts
        for label, *counts in query_expected(
            data_dir, "exact_distinct_outages"
        ).fetchall()
    }
    for label, row_count, *estimates in jobs.approx_distinct_outages(
        spark, data_dir
    ).collect():
        exact_row_count, *exact_counts = expected.pop(label)
        assert (row_count, estimates) == (
            exact_row_count,
            pytest.approx(exact_counts, rel=0.05, abs=2),
        )
    assert not expected


def test_approx_percentiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices = query_expected(data_dir, "spot_prices").df()
    monthly_prices = prices.groupby(
        ["regionid", prices.settlementdate.dt.strftime("%Y-%m")]
    ).rrp
    estimates = jobs.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * monthly_prices.ngroups
    for region, month, pct, n, rrp in estimates:
        values = np.sort(monthly_prices.get_group((region, month)))
        ranks = np.flatnonzero(values == rrp) + 1
        assert n == len(values)
        assert np.abs(ranks - n * pct / 100).min() <= 0.005 * n + 1


def test_approx_match_leaves_only_low_scoring_codes_unmatched(spark, data_dir):
    best_matches = query_expected(data_dir, "substation_rankings").filter(
        "candidate_rank = 1"
    )
    rows = best_matches.select(
        "substationid, station_no, regionid, match_score"
    ).fetchall()
    expected = [row if row[3] >= 80 else (row[0], None, None, None) for row in rows]
    assert_rows(jobs.approx_substation_match(spark, data_dir), expected)


def test_outage_regression_matches_numpy(spark, data_dir):
    predictors = ["rainfall", "maxtemp", *LAGGED_WEATHER]
    panel = (
        query_expected(data_dir, "study_panel")
        .df()
        .merge(query_expected(data_dir, "panel_lag_features").df())
    )
    expected = []
    for region, rows in panel.dropna(subset=[*predictors, "outage_count"]).groupby(
        "regionid"
    ):
        x, y = np.column_stack(
            [np.ones(len(rows)), rows[predictors]]
        ), rows.outage_count.to_numpy(float)
        coefs, _, rank, _ = np.linalg.lstsq(x, y)
        r_squared = 1 - np.var(y - x @ coefs) / np.var(y)
        if rank == x.shape[1]:
            expected += [
                (region, *term, len(y), r_squared)
                for term in zip(["intercept", *predictors], coefs)
            ]
    assert_rows(jobs.outage_weather_regression(spark, data_dir), expected)


def test_demand_model_matches_numpy(spark, data_dir):
    records = read(data_dir, "region_summary").dropna(
        subset=["settlementdate", "regionid", "totaldemand"]
    )
    records["obs_date"] = records.settlementdate.dt.normalize()
    records = records.merge(
        query_expected(data_dir, "weather_daily").df().dropna(subset=["maxtemp"])
    )
    actual = {
        row[0]: row[1:]
        for row in jobs.demand_temperature_model(spark, data_dir).collect()
    }
    for region, rows in records.groupby("regionid"):
        angle = (
            2 * np.pi * (rows.settlementdate - rows.obs_date).dt.total_seconds() / 86400
        )
        t = rows.maxtemp
        y = rows.totaldemand.to_numpy()
        test_mask = rows.obs_date.dt.year == 2024
        x = np.column_stack(
            [
                t**0,
                t,
                t * t,
                rows.obs_date.dt.weekday >= 5,
                np.sin(angle),
                np.cos(angle),
            ]
        )
        coefs, _, rank, _ = np.linalg.lstsq(x[~test_mask], y[~test_mask])
        rmse = (
            np.sqrt(np.mean((y - x @ coefs)[test_mask] ** 2))
            if test_mask.any()
            else None
        )
        if rank == x.shape[1]:
            assert actual.pop(region) == pytest.approx(
                (*coefs, sum(~test_mask), sum(test_mask), rmse), rel=1e-8
            )
    assert not actual


def test_weather_clusters_are_compact_converged_and_ordered_by_temperature(
    spark, data_dir, tmp_path
):
    labels = jobs.weather_regime_clusters(spark, data_dir, str(tmp_path)).toPandas()
    complete_days = (
        query_expected(data_dir, "city_weather").df(date_as_object=True).dropna()
    )
    days = complete_days.merge(labels).sort_values(
        ["maxtemp", "city", "obs_date"], ignore_index=True
    )
    assert len(days) == len(labels) == len(complete_days)
    features = days[["mintemp", "maxtemp"]].assign(
        rain=np.log1p(days.rainfall.clip(lower=0))
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(cluster_ids):
        return (
            ((features - features.groupby(cluster_ids).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(days.regime).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.sort_values("maxtemp").index) == [1, 2, 3, 4]
    assert np.mean(distances.argmin(axis=1) + 1 == days.regime) >= 0.98
    assert compute_inertia(days.regime) <= compute_inertia(days.index * 4 // len(days))
    assert len(spark.read.parquet(str(tmp_path / "regime_model")).first().centres) == 4


def test_spike_probabilities_beat_simple_baselines(spark, data_dir):
    keys = ["regionid", "settlementdate"]
    volumes = (
        read(data_dir, "region_summary")
        .groupby(keys)[["totaldemand", "availablegeneration"]]
        .mean()
    )
    intervals = volumes.join(
        read(data_dir, "dispatch_price").groupby(keys).rrp.max()
    ).dropna()
    intervals = intervals.query("availablegeneration > 0").reset_index()
    train_mask = intervals.settlementdate.dt.year < 2024
    scored = jobs.price_spike_classifier(spark, data_dir).toPandas().merge(intervals)
    assert len(scored) == sum(~train_mask) and scored.is_spike.equals(scored.rrp > 300)

    def compute_roc_auc(scores):
        n_positive = scored.is_spike.sum()
        n_negative = (~scored.is_spike).sum()
        return (
            scores.rank()[scored.is_spike].sum() - n_positive * (n_positive + 1) / 2
        ) / (n_positive * n_negative)

    def compute_log_loss(probability):
        return -np.log(np.where(scored.is_spike, probability, 1 - probability)).mean()

    load_ratio = scored.totaldemand / scored.availablegeneration
    assert scored.spike_probability.between(0, 1, inclusive="neither").all()
    assert (
        compute_roc_auc(scored.spike_probability) >= compute_roc_auc(load_ratio) - 0.05
    )
    assert compute_log_loss(scored.spike_probability) <= compute_log_loss(
        (intervals.rrp[train_mask] > 300).mean()
    )


def test_model_trained_without_spikes_predicts_low_probability(spark):
    schema = (
        "regionid string, settlementdate timestamp_ntz, is_spike boolean, load double"
    )
    no_spikes_df = make_df(
        spark,
        schema,
        [("R1", parse_ts("2020-01-01"), False, load / 10) for load in range(8)],
    )
    assert_rows(
        score_intervals(no_spikes_df, fit_spike_model(no_spikes_df)).select(
            "spike_probability"
        ),
        [(0.1,)] * 8,
    )


def test_learned_match_beats_similarity_baseline_on_holdout(spark, data_dir, tmp_path):
    predictions = jobs.learned_substation_match(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    baseline = (
        query_expected(data_dir, "substation_rankings")
        .filter("candidate_rank = 1")
        .df()
    )
    holdout = read(data_dir, "checked_substations").query("is_holdout")
    assert sorted(predictions.substationid) == sorted(baseline.substationid)
    assert predictions.confidence.between(0, 1).all()
    assert len(predictions.merge(holdout)) > len(baseline.merge(holdout))
    assert spark.read.parquet(
        str(tmp_path / "holdout_accuracy")
    ).first().code_count == len(holdout)


def test_learned_match_falls_back_to_similarity_without_labels(spark):
    codes_df = make_df(spark, "substationid string", [("K4_FERN",), ("--",), ("0071",)])
    schema = "station_no bigint, station_name string, regionid string"
    stations_df = make_df(
        spark, schema, [(1, None, "R1"), (2, "Fern", "R2"), (3, "Fig 71", "R3")]
    )
    index = NameIndex(stations_df, "station_name", "station_no")
    pairs_df = build_candidate_pairs(codes_df, index)
    empty_labels_df = make_df(spark, "substationid string, station_no bigint", [])
    weights = fit_match_model(build_training_pairs(pairs_df, empty_labels_df, index))
    assert_rows(
        select_best_matches(pairs_df, weights).drop("confidence"),
        [("K4_FERN", 2, "R2"), ("--", 1, "R1"), ("0071", 3, "R3")],
    )


def test_best_match_can_have_different_initial_and_lower_similarity(spark):
    stations = [
        (1, "Karbon", "R1"),
        (2, "Mount Kooroobina Down", "R2"),
        (3, "Zizz", "R3"),
    ]
    schema = "station_no bigint, station_name string, regionid string"
    index = NameIndex(make_df(spark, schema, stations), "station_name", "station_no")
    candidates_df = materialize(
        build_candidate_pairs(
            make_df(spark, "substationid string", [("KRBND",)]), index
        )
    )
    assert_rows(candidates_df.select("station_no"), [(1,)])
    weights = {"intercept": -5.0, "similarity": 4.0, "all_in_order": 2.5}
    expanded_df = materialize(expand_candidate_pairs(candidates_df, index, weights))
    assert_rows(expanded_df.select("station_no"), [(1,), (2,)])
    assert select_best_matches(expanded_df, weights).first().station_no == 2


def test_very_small_spike_probabilities_stay_strictly_ordered(spark):
    schema = (
        "regionid string, settlementdate timestamp_ntz, is_spike boolean, load double"
    )
    df = make_df(
        spark,
        schema,
        [("R1", None, False, load) for load in (-1e4, -60, -40, -20, 1e4)],
    )
    probabilities = [
        row.spike_probability for row in score_intervals(df, {"load": 1.0}).collect()
    ]
    assert [0, *probabilities, 1] == sorted({0, *probabilities, 1})
