"""Evaluate models against simple baselines, using the newer shard as a holdout set."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from beatbook.models import (
    anomalies,
    districts,
    forecast,
    offence_codes,
    risk,
    territories,
)
from beatbook.plans.shared_sql import INCIDENTS, is_usable_point
from tests.builders import date_text, make_incident, station
from tests.comparison import (
    assert_same_rows,
    duckdb_result,
    duckdb_rows,
    max_operator_output_rows,
    get_physical_plan,
)

TRAINING_SET_SQL = "(SELECT * FROM incidents_old ANTI JOIN incidents_new USING (dr_no))"
HAS_VALID_COORDINATES = f"{is_usable_point()} AND lat <> 0 AND lon <> 0"

RISK_LABELS = {
    risk.predict_gun_use: "coalesce(weapon_used_cd BETWEEN 100 AND 199, false)",
    risk.predict_arrest: "(status_cd = 'AR')",
}


def area_under_curve(scored):
    labels, scores = map(np.array, zip(*(row for row in scored if row[0] is not None)))
    positives = labels.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


@pytest.mark.parametrize("job", RISK_LABELS)
def test_risk_scores_meet_baseline_auc_and_are_calibrated(spark, city, job):
    label = RISK_LABELS[job]
    base_rate_sql = f"(SELECT avg({label}::INTEGER) FROM {TRAINING_SET_SQL})"
    offence_rates_sql = f"(SELECT crm_cd, avg({label}::INTEGER) AS share FROM {TRAINING_SET_SQL} GROUP BY 1)"
    baseline = duckdb_rows(
        f"""SELECT {label}, coalesce(share, {base_rate_sql})
            FROM incidents_new LEFT JOIN {offence_rates_sql} USING (crm_cd)""",
        city,
    )
    scored = [row[1:] for row in job(spark, city).collect()]
    assert area_under_curve(scored) > area_under_curve(baseline) - 0.01
    base_rate = duckdb_rows(base_rate_sql, city)[0][0]
    assert np.mean([score for _, score in scored]) == pytest.approx(base_rate, abs=0.01)


@pytest.mark.parametrize("job", RISK_LABELS)
def test_every_edge_case_row_gets_risk_score(spark, awkward, job):
    scored = job(spark, awkward).collect()
    expected = duckdb_rows(
        f"SELECT dr_no, {RISK_LABELS[job]} FROM incidents_new", awkward
    )
    assert_same_rows([row[:2] for row in scored], expected)
    assert all(0 <= row.probability <= 1 for row in scored)


def test_gun_use_model_has_no_target_or_holdout_leakage(spark, tables):
    armed = make_incident(1, weapon_used_cd=102)
    source = tables(
        incidents_old=[armed, make_incident(2)], incidents_new=[armed, make_incident(3)]
    )
    assert [
        row.probability for row in risk.predict_gun_use(spark, source).collect()
    ] == [0, 0]


@pytest.mark.parametrize("job", RISK_LABELS)
def test_risk_scores_stay_calibrated_with_heavily_duplicated_rows(spark, tables, job):
    rng = random.Random(0)
    rates = {1: 0.02, 2: 0.1, 3: 0.3, 4: 0.6}
    positive = (
        {"weapon_used_cd": 102} if job is risk.predict_gun_use else {"status_cd": "AR"}
    )

    def make_shard(dr_no, hot_sample):
        codes = rng.choices(list(rates), k=8000)
        samples = [(code, rng.random() < rates[code]) for code in codes] + [
            hot_sample
        ] * 4000
        base = make_incident(dr_no, status_cd="OP")
        return samples, [
            base | {"crm_cd": code} | (positive if label else {})
            for code, label in samples
        ]

    (train, old), (test, new) = make_shard(1, hot_sample=(4, True)), make_shard(
        2, hot_sample=(1, False)
    )
    scored = [
        row[1:]
        for row in job(spark, tables(incidents_old=old, incidents_new=new)).collect()
    ]
    train_rates = {
        code: np.mean([label for crm_cd, label in train if crm_cd == code])
        for code in rates
    }
    baseline = area_under_curve([(label, train_rates[code]) for code, label in test])
    assert area_under_curve(scored) > baseline - 0.01
    base_rate = np.mean([label for _, label in train])
    assert np.mean([score for _, score in scored]) == pytest.approx(
        base_rate, abs=0.005
    )


def test_regression_raises_when_not_converged(spark, city, monkeypatch):
    monkeypatch.setattr(risk, "_MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="didn't converge"):
        risk.predict_arrest(spark, city)


def test_empty_training_set_raises(spark, tables):
    with pytest.raises(ValueError, match="no rows to learn from"):
        risk.predict_arrest(spark, tables(incidents_new=[make_incident(1)]))


def test_area_predictions_meet_nearest_centroid_baseline(spark, folder):
    centroids = np.array(
        duckdb_rows(
            f"""SELECT area, avg(lat), avg(lon) FROM {TRAINING_SET_SQL} JOIN stations ON area = prec
                WHERE {HAS_VALID_COORDINATES} GROUP BY 1""",
            folder,
        )
    )
    predictions = territories.predict_area_from_point(spark, folder).collect()
    holdout_sql = (
        f"SELECT dr_no, lat, lon, area FROM incidents_new WHERE {HAS_VALID_COORDINATES}"
    )
    assert_same_rows([row[:4] for row in predictions], duckdb_rows(holdout_sql, folder))
    assert {row.predicted_area for row in predictions} <= set(centroids[:, 0])
    area_by_point = {(row.lat, row.lon): row.predicted_area for row in predictions}
    assert all(
        row.predicted_area == area_by_point[row.lat, row.lon] for row in predictions
    )

    eval_rows = [row for row in predictions if row.area in centroids[:, 0]]
    nearest = [
        centroids[np.hypot(*(centroids[:, 1:] - row[1:3]).T).argmin(), 0]
        for row in eval_rows
    ]
    baseline = np.mean([row.area == area for row, area in zip(eval_rows, nearest)])
    assert np.mean([row.area == row.predicted_area for row in eval_rows]) >= baseline


def test_offence_suggestions_beat_majority_class_baseline(spark, city):
    [(majority_class,)] = duckdb_rows(
        f"SELECT mode(crm_cd) FROM {TRAINING_SET_SQL} WHERE mocodes <> ''", city
    )
    predictions = (
        offence_codes.suggest_offence_from_mo_codes(spark, city).dropna().collect()
    )
    baseline = np.mean([row.crm_cd == majority_class for row in predictions])
    assert (
        np.mean([row.crm_cd == row.suggested_cd for row in predictions])
        >= baseline + 0.25
    )


def test_suggestions_ignore_order_and_duplicates_and_handle_unseen_codes(spark, tables):
    train = [make_incident(0, crm_cd=110, mocodes="01")] * 3 + [
        make_incident(0, crm_cd=220, mocodes="02 03")
    ]
    test_codes = {1: "02 03", 2: " 03  03 02", 3: "99", 4: " ", 5: None}
    test = [make_incident(dr_no, mocodes=codes) for dr_no, codes in test_codes.items()]
    source = tables(incidents_old=train, incidents_new=test)
    predictions = offence_codes.suggest_offence_from_mo_codes(spark, source).collect()
    assert sorted(predictions) == [(1, None, 220), (2, None, 220), (3, None, 110)]


def test_suggestions_use_predictive_code_in_large_vocabulary(spark, tables):
    code_lists = [" ".join(f"c{50 * row + n}" for n in range(50)) for row in range(400)]
    train = [
        make_incident(0, crm_cd=110, mocodes=f"{codes} {suffix}")
        for codes in code_lists
        for suffix in "ab"
    ]
    train += [make_incident(0, crm_cd=220, mocodes="decisive")] * 500
    source = tables(
        incidents_old=train, incidents_new=[make_incident(1, mocodes="decisive")]
    )
    assert offence_codes.suggest_offence_from_mo_codes(spark, source).collect() == [
        (1, None, 220)
    ]


def test_suggestions_avoid_cross_product_of_code_sets_and_offences(spark, tables):
    train = [
        make_incident(0, crm_cd=offence, mocodes=f"a b c own{offence}")
        for offence in range(40)
    ]
    test = [
        make_incident(n, mocodes=f"a b c own{n % 40} new{n}") for n in range(1, 501)
    ]
    source = tables(incidents_old=train, incidents_new=test)
    predictions = offence_codes.suggest_offence_from_mo_codes(spark, source)
    assert sorted(predictions.collect()) == [(n, None, n % 40) for n in range(1, 501)]
    assert max_operator_output_rows(predictions) <= 5 * len(test)


def test_suggestions_match_naive_bayes_across_multiple_blocks_and_bands(
    spark, tables, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(offence_codes, "_CODES_PER_BLOCK", 40)
    monkeypatch.setattr(offence_codes, "_OFFENCES_PER_BAND", 5)
    rng = random.Random(0)
    all_codes = [f"c{n}" for n in range(30)]
    train = [
        (rng.randrange(6), rng.sample(all_codes[:25], rng.randint(1, 4)))
        for _ in range(30)
    ]
    train += [(offence + 100, codes) for offence, codes in train]
    test_codes = {n: rng.sample(all_codes, rng.randint(1, 4)) for n in range(1, 101)}
    priors = Counter(offence for offence, _ in train)
    totals = Counter(offence for offence, codes in train for _ in codes)
    counts = Counter((offence, code) for offence, codes in train for code in codes)
    vocab_size = len({code for _, code in counts})

    def predict_offence(codes):
        def negative_log_posterior(offence):
            likelihoods = [
                (counts[offence, c] + 0.1) / (totals[offence] + vocab_size / 10)
                for c in codes
            ]
            return np.float32(-math.log(priors[offence] * math.prod(likelihoods)))

        candidates = sorted({offence for offence, code in counts if code in codes})
        return (
            min(candidates, key=negative_log_posterior)
            if candidates
            else max(sorted(priors), key=priors.get)
        )

    source = tables(
        incidents_old=[
            make_incident(0, crm_cd=cd, mocodes=" ".join(codes)) for cd, codes in train
        ],
        incidents_new=[
            make_incident(n, mocodes=" ".join(codes)) for n, codes in test_codes.items()
        ],
    )
    predictions = offence_codes.suggest_offence_from_mo_codes(spark, source).collect()
    assert sorted(predictions) == [
        (n, None, predict_offence(codes)) for n, codes in test_codes.items()
    ]


@pytest.mark.parametrize("codes, expected", [("99", [(1, None, 110)]), (None, [])])
def test_suggestions_with_only_unseen_or_null_codes(spark, tables, codes, expected):
    train = [make_incident(0, crm_cd=110, mocodes="01")]
    source = tables(
        incidents_old=train, incidents_new=[make_incident(1, mocodes=codes)]
    )
    assert (
        offence_codes.suggest_offence_from_mo_codes(spark, source).collect() == expected
    )


def test_forecasts_beat_seasonal_naive_baseline(spark, city):
    result = forecast.forecast_monthly_incidents(spark, city).toPandas()
    expected = duckdb_rows(
        f"""SELECT prec, m, count(*) FILTER (year(occ_day) = 2023),
                   count(*) FILTER (year(occ_day) = 2022)
            FROM (SELECT prec, unnest(range(1, 13)) AS m FROM stations)
            LEFT JOIN {INCIDENTS} ON area = prec AND month(occ_day) = m GROUP BY 1, 2""",
        city,
    )
    assert_same_rows(result.iloc[:, :4].values.tolist(), expected)
    assert (result.forecast >= 0).all()
    errors = result[["forecast", "year_before"]].sub(result.actual, axis=0).abs().sum()
    assert errors.forecast < errors.year_before


def test_forecasts_ignore_spikes_and_dates_outside_training_window(spark, tables):
    def make_rows(year, month, count, area=1):
        return [
            make_incident(1, area=area, date_occ=date_text(date(year, month, 1)))
        ] * count

    steady_rows = [
        make_rows(year, month, 1)[0]
        for year in range(2010, 2023)
        for month in range(1, 13)
    ] * 20
    outliers = (
        make_rows(2021, 5, 5000)
        + make_rows(2009, 12, 500)
        + make_rows(2023, 1, 500)
        + make_rows(2023, 1, 500, area=2)
    )
    stations = [station(1, 34.0, -118.0), station(2, 34.1, -118.0)]
    source = tables(incidents_old=steady_rows + outliers, stations=stations)
    for row in forecast.forecast_monthly_incidents(spark, source).collect():
        assert row.forecast == (pytest.approx(20, abs=4) if row.prec == 1 else 0)


def test_districts_are_assigned_to_nearest_centroid(spark, folder):
    query = f"SELECT rpt_dist_no, crm_cd FROM {INCIDENTS} WHERE rpt_dist_no + crm_cd NOT NULL"
    rows = duckdb_result(query, folder).to_pandas()
    counts = pd.crosstab(rows.rpt_dist_no, rows.crm_cd)
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    result = (
        districts.cluster_district_profiles(spark, folder)
        .toPandas()
        .sort_values("rpt_dist_no")
    )
    assert list(result.crime_total) == list(counts.sum(axis=1))
    assert set(result.cluster_no) == set(range(5))
    centroids = np.array(
        [profiles[result.cluster_no == n].mean(axis=0) for n in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=-1)
    assert list(result.cluster_no) == list(distances.argmin(axis=1))
    assert list(result.centre_distance) == pytest.approx(distances.min(axis=1))


def test_identical_profiles_share_a_cluster(spark, tables):
    rows = [make_incident(1, rpt_dist_no=n, crm_cd=110) for n in (1, 2, 2)]
    result = districts.cluster_district_profiles(spark, tables(incidents_old=rows))
    assert sorted(result.collect()) == [(1, 1, 0, 0.0), (2, 2, 0, 0.0)]


def test_five_distinct_profiles_form_five_clusters_even_if_similar(spark, tables):
    rows = [
        make_incident(1, rpt_dist_no=district, crm_cd=code)
        for district, common_code_count in enumerate([0, 0, 10, 500, 3000, 3001])
        for code in [220] + [110] * common_code_count
    ]
    result = sorted(
        districts.cluster_district_profiles(spark, tables(incidents_old=rows)).collect()
    )
    assert sorted(row.cluster_no for row in result[1:]) == list(range(5))
    assert result[0].cluster_no == result[1].cluster_no


def test_injected_anomalies_get_highest_scores(spark, tables):
    fraud = {"crm_cd": 110, "premis_cd": 1, "time_occ": 1400, "mocodes": "01"}
    robbery = {"premis_cd": 2, "time_occ": 300, "mocodes": "02", "weapon_used_cd": 102}
    normal_rows = [
        make_incident(0, **fraud),
        make_incident(0, crm_cd=220, **robbery),
    ] * 50
    anomalous_rows = [
        make_incident(1, **fraud | {column: value}) for column, value in robbery.items()
    ]

    source = tables(incidents_old=normal_rows, incidents_new=anomalous_rows)
    result = anomalies.unusual_incident_scores(spark, source).orderBy("score").collect()
    assert [row.dr_no for row in result] == [0] * 100 + [1] * 4
    assert {row.oddest_aspect for row in result[100:]} == {
        "place",
        "time",
        "method",
        "weapon",
    }


def test_every_edge_case_row_gets_anomaly_score(spark, awkward):
    scores_df = anomalies.unusual_incident_scores(spark, awkward)
    assert "hashpartitioning" not in get_physical_plan(scores_df)
    result = scores_df.collect()
    expected = duckdb_rows(f"SELECT shard, dr_no FROM {INCIDENTS}", awkward)
    assert_same_rows([row[:2] for row in result], expected)
    assert all(0 <= row.score < 100 for row in result)
