"""Check approximate queries and models against brute force, optimality or holdout accuracy."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.samples import appointment, at, make_df
from tests.support import run_sql_definition, collect_as_map, collect_records, run_sql
from turnout.catalog import QUERIES
from turnout.dashboards import estimates
from turnout.definitions import has_sql
from turnout.marts import layers
from turnout.marts.relations import load_mart
from turnout.models import balancing, logistic, queries, risk, smoothing
from turnout.operators.quantiles import QUARTILES
from turnout.schemas import FLAGS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def mart_in_pandas(data_dir: str) -> pd.DataFrame:
    return run_sql_definition("appointments_mart", data_dir).to_pandas(
        integer_object_nulls=True
    )


def assert_near_quantile(
    estimate: float, values: np.ndarray, probability: float
) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.01) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.01) * len(values) - 1


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_queries_handle_empty_tables(spark, empty_dir, name):
    expected_counts = {"approx_table_profile": 5, "no_show_odds_ratios": 9}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )


def test_distinct_patients_are_within_five_percent(spark, data_dir):
    mart = mart_in_pandas(data_dir)
    estimated = collect_records(QUERIES["approx_distinct_patients"](spark, data_dir))
    for grain, dimensions in estimates.PATIENT_GRAINS.items():
        rows = [row for row in estimated if row["grain"] == grain]
        assert sum(row["appointments"] for row in rows) == len(mart)
        for row in rows:
            group = mart
            if "clinic_name" in dimensions:
                group = group[group.clinic_name.isin([row["clinic_name"]])]
            if start := row["quarter_start"]:
                group = group[
                    (group.year == start.year) & (group.quarter * 3 - 2 == start.month)
                ]
            assert row["approx_patients"] == pytest.approx(
                group.patient_id.nunique(), 0.05, 2
            )


def test_distinct_estimates_ignore_duplicates_and_partitioning(spark):
    mart = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "'North' AS clinic_name", "2024 AS year", "1 AS quarter", "id AS patient_id"
    )
    shuffled = mart.union(mart.limit(9000)).repartition(7)
    original_counts, shuffled_counts = (
        collect_as_map(estimates.distinct_patients(df), "grain", "approx_patients")
        for df in (mart, shuffled)
    )
    assert original_counts == shuffled_counts
    assert original_counts["total"] == pytest.approx(60_000, rel=0.03)


def test_lead_quantile_rank_error_is_within_one_percent(spark, data_dir):
    mart = mart_in_pandas(data_dir).query("not same_day_appointment")
    for row in collect_records(QUERIES["approx_lead_quantiles"](spark, data_dir)):
        lead_times = mart.lead_time_days[
            mart.clinic_name.isin([row["clinic_name"]])
        ].to_numpy()
        assert row["appointments"] == len(lead_times)
        for name, probability in estimates.LEAD_QUANTILES.items():
            assert_near_quantile(row[name], lead_times, probability)


def test_approx_table_profile_is_within_tolerance(spark, data_dir):
    for row in collect_records(QUERIES["approx_table_profile"](spark, data_dir)):
        name = row["column_name"]
        expr = f"epoch({name})" if name.endswith("_day") else f"{name}::DOUBLE"
        values = run_sql(
            f"SELECT {expr} AS x FROM appointments_raw WHERE NOT isnan(x)", data_dir
        )
        values = values["x"].to_numpy()
        assert row["value_count"] == len(values)
        assert row["approx_distinct"] == pytest.approx(len(set(values)), 0.05, 2)
        for label, probability in QUARTILES.items():
            assert_near_quantile(row[label], values, probability)


def test_odds_ratios_match_reference_newton_fit(spark, data_dir):
    rows = mart_in_pandas(data_dir).query("not same_day_appointment")
    rows = rows.dropna(subset=["no_show", "sms_sent"])
    terms = {
        "intercept": 1,
        "sms_sent": rows.sms_sent,
        "log_lead": np.log1p(rows.lead_time_days),
        "age_decades": rows.age / 10,
        **{flag: rows[flag] == 1 for flag in FLAGS},
        "disability": rows.disability.astype(float) > 0,
    }
    x = pd.DataFrame(terms).to_numpy(float)
    y = rows.no_show.to_numpy(float)
    coefficients = np.zeros(len(terms))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve(
            (x.T * probs * (1 - probs)) @ x, x.T @ (y - probs)
        )
    fitted = queries.no_show_odds_ratios(spark, data_dir)
    expected = dict(zip(terms, np.exp(coefficients), strict=True))
    assert collect_as_map(fitted, "term", "odds_ratio") == pytest.approx(
        expected, rel=1e-9
    )
    assert fitted.first().training_rows == len(rows)


@pytest.mark.parametrize("ages_missing", [(), (20,), (20, 30), (20, 30, 40, 50)])
def test_odds_ratios_handle_separable_and_single_class_data(spark, ages_missing):
    rows = [
        appointment(age, age=age, no_show="Yes" if age in ages_missing else "No")
        for age in (20, 30, 40, 50)
    ]
    fitted = logistic.odds_ratios(layers.raw_to_mart(make_df(spark, rows)))
    assert [row.training_rows for row in fitted.collect()] == [4] * 9


def test_fitted_prior_maximizes_likelihood(spark, data_dir):
    smoothed = queries.clinic_smoothed_rates(spark, data_dir)
    clinics, (rate, strength) = smoothed.collect(), smoothing.fit_prior(smoothed)

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(m: float, s: float) -> float:
        a, b = m * s, (1 - m) * s
        return sum(
            log_beta(k + a, n - k + b) - log_beta(a, b) for _, n, k, *_ in clinics
        )

    rates = [rate - 1e-4, rate, rate + 1e-4, *np.linspace(0.05, 0.95, 19)]
    strengths = np.clip(
        [strength * 0.999, strength * 1.001, *np.geomspace(1, 1000, 30)], 1, 1000
    )
    fitted_log_likelihood = log_likelihood(rate, strength)
    assert all(
        log_likelihood(m, s) <= fitted_log_likelihood + 1e-9
        for m in rates
        for s in strengths
    )
    for _, appointments, no_shows, smoothed_rate, prior_rate in clinics:
        assert prior_rate == pytest.approx(rate)
        expected = (no_shows + rate * strength) / (appointments + strength)
        assert smoothed_rate == pytest.approx(expected)


def test_recovers_known_prior_from_many_large_clinics(spark):
    rng = np.random.default_rng(7)
    sizes = rng.integers(10**6, 11 * 10**5, 5000)
    no_shows = rng.binomial(sizes, rng.beta(0.2 * 60, 0.8 * 60, len(sizes)))
    clinics = spark.createDataFrame(
        pa.table({"appointments": sizes, "no_shows": no_shows})
    )
    assert smoothing.fit_prior(clinics) == pytest.approx((0.2, 60), rel=0.05)


@pytest.mark.parametrize("outcome, rate", [("No", 0.0), ("Yes", 1.0)])
def test_single_class_rates_are_not_smoothed(spark, outcome, rate):
    mart = layers.raw_to_mart(make_df(spark, [appointment(1, no_show=outcome)]))
    assert smoothing.smoothed_rates(mart).first()[-2:] == (rate, rate)


def test_weights_balance_treatment_and_control_groups(spark, data_dir, warehouse):
    rows = mart_in_pandas(data_dir).query("lead_time_days > 1")
    rows = rows.dropna(subset=["no_show", "sms_sent"]).drop_duplicates("appointment_id")
    weights = queries.reminder_balancing_weights(spark, data_dir, warehouse.root.path)
    assert weights.count() == len(rows)
    rows["weight"] = rows.appointment_id.map(
        collect_as_map(weights, "appointment_id", "weight")
    )
    assert (np.isfinite(rows.weight) & (rows.weight > 0)).all()
    reported = collect_as_map(
        warehouse.table(queries.REMINDER_RATES), "sms_sent", "weighted_rate"
    )
    for sms_sent, group in rows.groupby("sms_sent"):
        assert group.weight.sum() == pytest.approx(len(rows))
        assert reported[sms_sent] == pytest.approx(
            np.average(group.no_show, weights=group.weight)
        )
        for covariate in (
            np.log1p(rows.lead_time_days),
            rows.age,
            *(rows[f] == 1 for f in FLAGS),
        ):
            weighted_mean = np.average(covariate[group.index], weights=group.weight)
            assert abs(weighted_mean - covariate.mean()) < 0.01 * covariate.std()
    assert all(
        abs(row.after) < 0.01
        for row in warehouse.table(queries.REMINDER_BALANCE).collect()
    )


@pytest.mark.parametrize("reminded_from", [0, 10])
def test_weights_remain_valid_when_groups_do_not_overlap(spark, reminded_from):
    rows = [
        appointment(
            lead_days,
            scheduled_day=at("2024-06-10") - timedelta(lead_days),
            sms_reminder=int(lead_days >= reminded_from),
        )
        for lead_days in range(2, 20)
    ]
    eligible = balancing.select_eligible(layers.raw_to_mart(make_df(spark, rows)))
    weights = balancing.fit_balance(eligible).weigh(eligible).toPandas()
    assert (weights.weight > 0).all()
    assert weights.groupby("sms_sent").weight.sum().to_numpy() == pytest.approx(
        len(rows)
    )


def test_infeasible_covariate_does_not_unbalance_other_covariates(spark, small_dir):
    sms_excluding_hypertension = F.expr("sms_sent AND hypertension != 1")
    mart = load_mart(spark, small_dir).withColumn(
        "sms_sent", sms_excluding_hypertension
    )
    report = balancing.fit_balance(balancing.select_eligible(mart)).report()
    unbalanced = report.where("abs(after) > 0.01").select("sms_sent", "covariate")
    assert unbalanced.collect() == [(True, "hypertension")]


def test_risk_model_outperforms_baseline_on_holdout(spark, medium_dir, warehouse):
    mart = mart_in_pandas(medium_dir).drop_duplicates("appointment_id")
    is_test = mart.appointment_at >= queries.TRAINING_CUTOFF
    scores = queries.no_show_risk_scores(spark, medium_dir, warehouse.root.path)
    risks = collect_as_map(scores, "appointment_id", "risk")
    assert scores.count() == is_test.sum()
    assert all(0 < value < 1 for value in risks.values())

    train, test = (
        split.dropna(subset="no_show") for split in (mart[~is_test], mart[is_test])
    )
    no_show = test.no_show.to_numpy(bool)
    predictions = {
        "risk": test.appointment_id.map(risks),
        "baseline": test.same_day_appointment.map(
            train.no_show.astype(float).groupby(train.same_day_appointment).mean()
        ),
    }
    log_loss, auc = {}, {}
    for name, probs in predictions.items():
        log_loss[name] = -np.log(np.where(no_show, probs, 1 - probs)).mean()
        auc[name] = (probs.rank()[no_show].mean() - (no_show.sum() + 1) / 2) / (
            ~no_show
        ).sum()
    assert log_loss["risk"] < log_loss["baseline"]
    assert auc["risk"] > auc["baseline"] + 0.04
    reported = warehouse.table(queries.RISK_QUALITY)
    assert collect_as_map(reported, "predictor", "log_loss") == pytest.approx(log_loss)
    assert collect_as_map(reported, "predictor", "area_under_roc") == pytest.approx(
        auc, abs=1e-4
    )


def test_holdout_labels_do_not_leak_into_risk_scores(spark, strained, awkward_dir):
    cutoff = queries.TRAINING_CUTOFF
    relabeled = load_mart(strained, awkward_dir).withColumn(
        "no_show",
        F.when(F.col("appointment_at") >= cutoff, True).otherwise(F.col("no_show")),
    )
    original_scores, relabeled_scores = (
        collect_as_map(risk.score_appointments(mart, cutoff), "appointment_id", "risk")
        for mart in (load_mart(spark, awkward_dir), relabeled)
    )
    assert original_scores and original_scores == relabeled_scores


def test_age_outlier_does_not_cause_premature_convergence(spark, medium_dir):
    mart = load_mart(spark, medium_dir)
    outlier = layers.raw_to_mart(make_df(spark, [appointment(0, age=2**31 - 1)]))
    # No-show odds decrease with age, so an outlier who attended adds no loss at the optimum.
    expected = collect_as_map(logistic.odds_ratios(mart), "term", "odds_ratio")
    assert expected["age_decades"] < 0.95
    actual = collect_as_map(
        logistic.odds_ratios(mart.union(outlier)), "term", "odds_ratio"
    )
    assert actual == pytest.approx(expected, rel=1e-6)


def test_unconverged_fit_returns_null_odds_ratios(
    spark, small_dir, monkeypatch, caplog
):
    monkeypatch.setattr(logistic, "_ATTEMPTS", [(1e-7, 1)])
    ratios = collect_as_map(
        queries.no_show_odds_ratios(spark, small_dir), "term", "odds_ratio"
    )
    assert set(ratios.values()) == {None}
    assert "has not converged" in caplog.text


def test_auc_distinguishes_nearly_equal_scores(spark):
    schema = {"no_show": "boolean", "risk": "double", "baseline": "double"}
    rows = (
        dict(zip(schema, row))
        for row in [(True, 0.200004, 0.2), (False, 0.200001, 0.2)]
    )
    metrics = risk.evaluate_holdout(make_df(spark, rows, schema))
    assert collect_as_map(metrics, "predictor", "area_under_roc") == {
        "risk": 1.0,
        "baseline": 0.5,
    }


def test_likelihood_uses_exact_counts_for_large_clinics(spark, monkeypatch):
    counts, original = [], smoothing._Likelihood
    monkeypatch.setattr(
        smoothing, "_Likelihood", lambda *a: counts.extend(a[1]) or original(*a)
    )
    smoothing.fit_prior(
        spark.range(2).selectExpr("1000000 + id AS appointments", "1L AS no_shows")
    )
    assert sorted(counts) == [1, 999_999, 1_000_000, 1_000_000, 1_000_001]
