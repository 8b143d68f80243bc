"""Test that the models beat naive baselines on holdout data, avoid leakage and handle edge cases."""

import random
from decimal import Decimal
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    fact_record,
    collect_sorted_rows,
    create_table_df,
    collect_sorted_values,
)
from wardstar.folders import read_star, read_table
from wardstar.functions.measures import is_discharged, stay_days
from wardstar.models import forecast, matching, queries, segments, stays
from wardstar.models.personas import build_personas
from wardstar.schemas import FACTS, PATIENTS


@pytest.fixture(scope="module")
def facts(spark, sample_data):
    return read_table(spark, str(sample_data / "sf0.1"), FACTS)


@pytest.fixture(scope="module")
def few_facts(spark, sample_data):
    return read_table(spark, str(sample_data / "sf0.01"), FACTS)


def days_ago(facts):
    return F.datediff(stays.get_latest_admission_date(facts), "admission_date")


def replace_where(facts, column, condition, value):
    return facts.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def build_star(spark, patients, facts):
    records = (
        dict(zip(PATIENTS.columns, (patient_id, "_".join(identity), *identity)))
        for patient_id, identity in enumerate(patients, start=1)
    )
    return {
        PATIENTS: create_table_df(spark, PATIENTS, records),
        FACTS: create_table_df(spark, FACTS, facts),
    }


def test_length_of_stay_model_beats_median_baseline_without_leakage(few_facts):
    is_recent = days_ago(few_facts) <= stays.RECENT_DAYS
    median = (
        few_facts.where(~is_recent & is_discharged())
        .agg(F.median(stay_days()))
        .first()[0]
    )
    predictions_df = stays.predict_stay_lengths(few_facts)
    actual, predicted = np.array(
        collect_sorted_rows(predictions_df.dropna(), "actual_days", "predicted_days")
    ).T
    assert predictions_df.count() == few_facts.where(is_recent).count()
    assert abs(actual - predicted).mean() <= 0.8 * abs(actual - median).mean()

    masked_predictions_df = stays.predict_stay_lengths(
        replace_where(few_facts, "discharge_date", is_recent, None)
    )
    assert dict(
        collect_sorted_rows(masked_predictions_df, "admission_id", "predicted_days")
    ) == pytest.approx(
        dict(collect_sorted_rows(predictions_df, "admission_id", "predicted_days")),
        abs=0.002,
    )


def test_billing_model_beats_median_baseline_without_leakage(few_facts):
    is_recent = days_ago(few_facts) <= stays.RECENT_DAYS
    median = few_facts.where(~is_recent).agg(F.median("billing_amount")).first()[0]
    predictions_df = stays.predict_bills(few_facts)
    billed_rows = collect_sorted_rows(
        predictions_df.dropna(), "billing_amount", "expected_billing"
    )
    actual, predicted = np.array(billed_rows, dtype=float).T
    assert (
        predictions_df.count()
        == few_facts.where(is_recent | F.isnull("billing_amount")).count()
    )
    assert np.median(abs(actual - predicted)) <= 0.75 * np.median(abs(actual - median))

    masked_predictions_df = stays.predict_bills(
        replace_where(few_facts, "billing_amount", is_recent, None)
    )
    assert dict(
        collect_sorted_rows(masked_predictions_df, "admission_id", "expected_billing")
    ) == pytest.approx(
        dict(collect_sorted_rows(predictions_df, "admission_id", "expected_billing")),
        abs=0.02,
    )


def test_readmission_model_auc_beats_random_baseline(facts):
    predictions = stays.predict_readmissions(facts).toPandas()
    num_positive = predictions.readmitted.sum()
    num_negative = (~predictions.readmitted).sum()
    rank_sum = predictions.risk.rank()[predictions.readmitted].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert auc >= 0.57


def test_readmission_labels_and_default_risk_without_training_data(spark):
    fact_rows = [
        fact_record(1, admitted=0, discharged=34),
        fact_record(2, admitted=0, discharged=35),
        fact_record(3, admitted=65, discharged=65),
        fact_record(4, admitted=96, discharged=370),
        fact_record(5, admitted=96, discharged=371),
        fact_record(6, admitted=96, discharged=90),
        fact_record(7, admitted=96, discharged=99, patient_id=-1),
        fact_record(8, admitted=400, discharged=None),
    ]
    assert collect_sorted_rows(
        stays.predict_readmissions(create_table_df(spark, FACTS, fact_rows))
    ) == [
        (2, True, 0.5),
        (3, False, 0.5),
        (4, True, 0.5),
    ]


def test_predictions_default_to_zero_without_training_data(spark):
    recent_only_df = create_table_df(spark, FACTS, [fact_record(1)])
    assert collect_sorted_rows(stays.predict_stay_lengths(recent_only_df)) == [
        (1, 3, 0)
    ]
    assert collect_sorted_rows(stays.predict_bills(recent_only_df)) == [(1, 100, 0)]
    assert collect_sorted_rows(forecast.forecast_admissions(recent_only_df)) == []


def test_forecast_beats_recent_mean_baseline_without_leakage(facts):
    recency_days = days_ago(facts)
    recent_mean = facts.where(recency_days.between(28, 55)).count() / 28
    forecast_df = forecast.forecast_admissions(facts)
    daily_df = forecast_df.groupBy("forecast_date").sum(
        "actual_admissions", "expected_admissions"
    )
    actual, predicted = np.array(collect_sorted_rows(daily_df.drop("forecast_date"))).T
    assert (len(actual), actual.sum()) == (28, facts.where(recency_days < 28).count())
    assert abs(actual - predicted).mean() <= 0.8 * abs(actual - recent_mean).mean()

    masked_forecast_df = forecast.forecast_admissions(
        facts.where(~recency_days.between(1, 27))
    )
    assert collect_sorted_values(
        masked_forecast_df, "expected_admissions"
    ) == pytest.approx(
        collect_sorted_values(forecast_df, "expected_admissions"), abs=1e-5
    )


@pytest.mark.parametrize(
    ("days", "expected"),
    [([-1], 1), (range(-20, 0), 1), ([-20_000, *range(-700, 0), *range(-700, 0)], 2)],
    ids=["one day", "three weeks", "a stray date decades ago"],
)
def test_constant_history_produces_flat_forecast(spark, days, expected):
    fact_rows = [
        fact_record(admission_id, admitted)
        for admission_id, admitted in enumerate([*days, 27])
    ]
    forecast_df = forecast.forecast_admissions(create_table_df(spark, FACTS, fact_rows))
    assert collect_sorted_values(forecast_df, "expected_admissions") == pytest.approx(
        [expected] * 28, rel=0.25
    )


def test_segmentation_recovers_synthetic_clusters(spark):
    rng = random.Random(5)
    # Synthetic patient profiles: (age, admissions, nights, billing amount).
    profiles = [(25, 1, 1, 1_000), (50, 8, 3, 8_000), (80, 2, 20, 60_000)]
    fact_rows = []
    for patient_id in range(1, 151):
        age, admissions, nights, billing_amount = profiles[patient_id % 3]
        for _ in range(admissions):
            features = {
                "age_at_admission": age + rng.randint(-5, 5),
                "billing_amount": Decimal(
                    round(billing_amount * rng.uniform(0.8, 1.2))
                ),
            }
            fact_rows.append(
                fact_record(
                    len(fact_rows), discharged=nights, patient_id=patient_id, **features
                )
            )

    segments_df = segments.cluster_patients(build_star(spark, [], fact_rows), count=3)
    assert collect_sorted_rows(segments_df, "patient_id", "segment_id") == [
        (n, n % 3 + 1) for n in range(1, 151)
    ]
    assert (
        dict(collect_sorted_rows(segments_df, "segment_id", "segment"))[3]
        == "older, long stays, high bills"
    )


def test_matching_links_duplicate_records_and_splits_false_merges(spark):
    rng = random.Random(5)
    patients, fact_rows, true_ids = [], [], {}

    def add_admission(person_id, identity, birth_year, hospital_id):
        if identity not in patients:
            patients.append(identity)
        patient_id = patients.index(identity) + 1
        true_ids[patient_id, birth_year] = person_id
        foreign_keys = {"hospital_id": hospital_id, "insurance_id": person_id % 7}
        age = day(0).year - birth_year
        fact_rows.append(
            fact_record(
                len(fact_rows),
                patient_id=patient_id,
                age_at_admission=age,
                **foreign_keys,
            )
        )

    for person_id in range(400):
        name = "".join(rng.choices(ascii_lowercase, k=9))
        gender = rng.choice("FM")
        blood_type, other_blood_type = rng.sample(["A", "B", "AB", "O"], 2)
        birth_year, hospital_id = rng.randint(1940, 1990), rng.randrange(40)
        add_admission(person_id, (name, gender, blood_type), birth_year, hospital_id)
        match person_id % 8:
            case 0:
                add_admission(
                    person_id,
                    (name[:4] + name[5:], gender, blood_type),
                    birth_year + 1,
                    hospital_id,
                )
            case 1:
                add_admission(
                    person_id, (name, gender, other_blood_type), birth_year, hospital_id
                )
            case 2:
                add_admission(
                    person_id + 1_000,
                    (name, gender, blood_type),
                    birth_year + 20,
                    rng.randrange(40),
                )
            case 3:
                other_identity = (name, rng.choice("FM"), other_blood_type)
                add_admission(
                    person_id + 1_000,
                    other_identity,
                    rng.randint(1940, 1990),
                    rng.randrange(40),
                )

    matched_df = matching.match_patients(build_star(spark, patients, fact_rows))
    predicted_ids = {
        (row.patient_id, row.birth_year): row.person_id for row in matched_df.collect()
    }
    assert predicted_ids.keys() == true_ids.keys()
    true_pairs, predicted_pairs = (
        {(a, b) for a, b in combinations(true_ids, 2) if person_ids[a] == person_ids[b]}
        for person_ids in (true_ids, predicted_ids)
    )
    assert len(true_pairs & predicted_pairs) >= 0.95 * max(
        len(true_pairs), len(predicted_pairs)
    )
    assert matched_df.where("record_persons = 2").count() >= 95


def test_matching_splits_frequent_birth_years_but_merges_single_age_typo(
    spark, sample_data
):
    # Synthetic patient records whose admissions all share one hospital and one insurer.
    birth_years = {
        10**9: [1940] * 10 + [1995] * 10 + [1970],
        10**9 + 1: [1950] * 6 + [1986],
    }
    admissions = [
        (patient_id, year)
        for patient_id, years in birth_years.items()
        for year in years
    ]
    fact_rows = [
        fact_record(
            10**9 + i, patient_id=patient_id, age_at_admission=day(0).year - birth_year
        )
        for i, (patient_id, birth_year) in enumerate(admissions)
    ]
    patient_rows = [
        dict(zip(PATIENTS.columns, (n, f"r{n}", str(n) * 2, "F", "A")))
        for n in birth_years
    ]
    sample_star = read_star(spark, str(sample_data / "sf0.01"))
    synthetic_rows = {FACTS: fact_rows, PATIENTS: patient_rows}
    star = {
        t: sample_star[t].union(create_table_df(spark, t, rows))
        for t, rows in synthetic_rows.items()
    }

    matched_df = matching.match_patients(star).where("patient_id >= 1e9")
    person_ids = dict(collect_sorted_rows(matched_df, "birth_year", "person_id"))
    assert person_ids[1940] != person_ids[1995] and person_ids[1970] in (
        person_ids[1940],
        person_ids[1995],
    )
    assert person_ids[1950] == person_ids[1986]


@pytest.fixture
def match_model(monkeypatch):
    """Patch in a model with fixed weights, since the synthetic data is too small to train on."""
    m_probs, u_probs = np.array(
        [[0.98, 0.9, 0.85, 0.8, 0.85], [0.5, 0.13, 0.04, 0.01, 0.2]]
    )
    model = matching.MatchModel(m_probs, u_probs, match_share=0.5, record_share=0.5)
    monkeypatch.setattr(matching, "learn_model", lambda *_: model)
    return model


def build_star_with_stays(spark, patients, stay_specs):
    """Build a star schema from (patient ID, birth year, hospital ID, insurance ID, stay count) tuples."""
    fact_rows = []
    for patient_id, birth_year, hospital_id, insurance_id, stay_count in stay_specs:
        foreign_keys = {
            "patient_id": patient_id,
            "hospital_id": hospital_id,
            "insurance_id": insurance_id,
        }
        age = birth_year and day(0).year - birth_year
        fact_rows += [
            fact_record(len(fact_rows) + n, age_at_admission=age, **foreign_keys)
            for n in range(stay_count)
        ]
    return build_star(spark, patients, fact_rows)


def assert_matches_brute_force(matched_df, star, model):
    """Assert that the matches agree with brute-force pairwise scoring.

    Assumes no two patient names in the star schema are one edit apart.
    """
    personas_df = build_personas(star)
    block_sizes_df = personas_df.groupBy("patient_name").agg(
        F.count("*").alias("block_size")
    )
    support = F.expr("IF(birth_year IS NULL, 0, admissions) AS support")
    persona = F.struct(support, *personas_df.columns)
    left_df, right_df = (
        personas_df.select("patient_name", persona.alias(n)) for n in ("one", "other")
    )
    pairs_df = left_df.join(right_df, "patient_name").join(
        block_sizes_df, "patient_name"
    )

    edges, best_cross_year_edges = [], {}
    for left, right, probability in pairs_df.select(
        "one", "other", model.probability()
    ).collect():
        a, b = right.persona_id, left.persona_id
        if (left.support, b) >= (right.support, a) or probability < 0.5:
            continue
        edge = probability, right.support, a, b
        if (
            right.birth_year is None
            or abs((left.birth_year or 0) - right.birth_year) <= 1
        ):
            edges.append(edge)
        else:
            best_cross_year_edges[b] = max(edge, best_cross_year_edges.get(b, edge))

    person_ids = {
        persona_id: persona_id
        for persona_id in collect_sorted_values(personas_df, "persona_id")
    }
    probabilities = dict.fromkeys(person_ids)
    for probability, _, a, b in sorted([*edges, *best_cross_year_edges.values()]):
        probabilities[a] = probabilities[b] = probability
        root_id, merged_id = sorted([person_ids[a], person_ids[b]])
        person_ids = {
            persona_id: root_id if old_id == merged_id else old_id
            for persona_id, old_id in person_ids.items()
        }
    actual_rows = matched_df.collect()
    assert {row.persona_id: row.person_id for row in actual_rows} == person_ids
    assert {r.persona_id: r.match_probability for r in actual_rows} == pytest.approx(
        probabilities, abs=1e-4
    )


def test_age_typo_matches_person_with_closest_birth_year(spark, match_model):
    # A single synthetic patient record.
    stay_specs = [(1, 1940, 1, 1, 10), (1, 1995, 1, 1, 9), (1, 1992, 1, 1, 1)]
    star = build_star_with_stays(spark, [("namesake", "F", "A")], stay_specs)
    matched_df = matching.match_patients(star)
    person_ids = dict(collect_sorted_rows(matched_df, "birth_year", "person_id"))
    assert person_ids[1992] == person_ids[1995] != person_ids[1940]
    assert_matches_brute_force(matched_df, star, match_model)


def test_matching_agrees_with_brute_force_for_any_block_size(spark, match_model):
    # Synthetic records sharing four names, some with a missing age or hospital.
    rng = random.Random(7)
    name_counts = {"rare": 3, "unusual": 12, "common": 60, "everywhere": 110}
    patients = [
        (name, rng.choice("FM"), rng.choice("AABO"))
        for name, record_count in name_counts.items()
        for _ in range(record_count)
    ]
    stay_specs = [
        (
            patient_id,
            birth_year,
            rng.choice([1, 1, 2, -1]),
            rng.randint(1, 2),
            rng.choice([1, 1, 4]),
        )
        for patient_id in range(1, len(patients) + 1)
        for birth_year in rng.sample(
            [*range(1930, 2000), *[None] * 9], rng.randint(1, 3)
        )
    ]
    star = build_star_with_stays(spark, patients, stay_specs)
    assert_matches_brute_force(matching.match_patients(star), star, match_model)


@pytest.mark.parametrize(
    ("job", "estimate"),
    [
        (queries.predict_length_of_stay, "predicted_days"),
        (queries.predict_billing, "expected_billing"),
        (queries.predict_readmission, "risk"),
        (queries.forecast_admissions, "expected_admissions"),
        (queries.patient_segments, "segment_id"),
        (queries.probabilistic_patient_matching, "person_id"),
    ],
)
def test_predictions_are_finite_and_non_negative_on_edge_cases(
    spark, odd_tables, job, estimate
):
    predictions = np.array(
        collect_sorted_values(job(spark, odd_tables), estimate), dtype=float
    )
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )
