"""Probabilistic patient matching (Fellegi and Sunter, "A theory for record linkage", 1969).

Personas are blocked on names that are identical or one edit apart. Within a block, each of five
comparison fields adds evidence for or against a match, with weights learned without labels. The
prior match probability is lower in large blocks, such as those of common names.

A birth year mismatch is weighted by the size of the gap and the number of supporting admissions:
one mistyped age is plausible, but ten identical typos are not. Personas from the same record share
gender and blood type by construction, so those fields carry no weight for them.

The result is equivalent to scoring every pair in each block and record. Records and small blocks
enumerate all their pairs. Large blocks are grouped by each set of fields whose agreement can
produce a match. A persona is then compared with the highest-support persona of each birth year in
its groups, since no other persona of that year can score higher.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.measures import all_of
from wardstar.functions.tuning import array_literal
from wardstar.models.personas import build_personas
from wardstar.operators.components import with_component
from wardstar.operators.joins import with_group_totals
from wardstar.operators.near_text import find_one_edit_groups
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Star, repartition_if_few_splits

COMPARISON_FIELDS = (
    "gender",
    "blood_type",
    "birth_year",
    "hospital_id",
    "insurance_id",
)

_BLOCKING_KEY = ("hub", "cut")
_GROUPING_FIELDS = tuple(name for name in COMPARISON_FIELDS if name != "birth_year")
# Up to this block size, enumerating all pairs is cheaper than grouping. The result is the same.
_LISTED_BLOCK_SIZE = 32
# Birth years agree if they differ by at most one, so each year agrees with this many years.
_BIRTH_YEAR_TOLERANCE = 3
# Expected number of true matches per persona. Only used to set the prior.
_EXPECTED_MATCHES = 2.0
_TRAINING_ITERATIONS = 50

# Cap the prior so that distinct people sharing a name stay possible, however many pairs match.
_MAX_PRIOR = 0.98
# Fields that always agree or always disagree between personas from the same record.
_RECORD_INVARIANT_FIELDS = ("gender", "blood_type", "birth_year")
# Assumed fraction of mistyped ages. An error of n years has probability proportional to 1 / n.
_AGE_TYPO_RATE = 0.03
_AGE_ERROR_NORMALIZER = sum(1 / years for years in range(2, 111))


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter parameters: per-field agreement probabilities and prior match rates.

    `if_same` and `by_chance` are the m and u probabilities. `match_share` applies to personas from
    different records in a small block, and `record_share` to personas from the same record.
    """

    if_same: np.ndarray
    by_chance: np.ndarray
    match_share: float
    record_share: float

    def weights(self, agrees: np.ndarray | bool) -> np.ndarray:
        """Return each field's log likelihood ratio for the given agreement patterns."""
        agree_weights = np.log(self.if_same / self.by_chance)
        disagree_weights = np.log((1 - self.if_same) / (1 - self.by_chance))
        return np.where(agrees, agree_weights, disagree_weights)

    def prior_weight(self) -> Column:
        """Return the prior log-odds of a cross-record match within a block."""
        prior = F.least(
            F.lit(self.match_share), _EXPECTED_MATCHES / (F.col("block_size") - 1)
        )
        return F.log(prior / (1 - prior))

    def probability(self) -> Column:
        """Return the probability that the personas `one` and `other` are the same person."""
        record_weight = math.log(self.record_share / (1 - self.record_share))
        weight = F.when(_is_same_record(), record_weight).otherwise(self.prior_weight())
        for name, agree_weight, disagree_weight in zip(
            COMPARISON_FIELDS, self.weights(True), self.weights(False)
        ):
            is_invariant = _is_same_record() & F.lit(name in _RECORD_INVARIANT_FIELDS)
            weight += (
                F.when(is_invariant, 0)
                .when(_field_agrees(name), agree_weight)
                .otherwise(disagree_weight)
            )
        return 1 / (1 + F.exp(-weight - _birth_year_gap_weight(self.by_chance)))


def match_patients(star: Star, threshold: float = 0.5) -> DataFrame:
    """Return one row per persona, with a `person_id` shared by all its matches.

    `match_probability` is the probability of the best match, or null if there is none.
    `person_records` above 1 means the person has duplicate records. `record_persons` above 1 means
    the record combines different people with the same name. An admission belongs to the persona
    whose birth year range contains the year implied by its age.
    """
    personas = build_personas(star)
    blocks = _build_blocks(personas)
    records = personas.select("patient_id", _persona_struct().alias("one"))
    cross_record_pairs = _build_training_pairs(blocks, _BLOCKING_KEY).filter(
        ~_is_same_record()
    )
    model = learn_model(
        cross_record_pairs, _build_training_pairs(records, ["patient_id"]), personas
    )
    edges = materialize(
        _find_match_edges(blocks, records, model, threshold), "persona-links"
    )

    persona_edges = edges.withColumn("persona_id", F.explode(F.array("a", "b")))
    match_probabilities = persona_edges.groupBy("persona_id").agg(
        F.round(F.max("probability"), 4).alias("match_probability")
    )
    persons = with_group_totals(
        with_component(personas, "persona_id", edges),
        ["component"],
        F.min("persona_id").alias("person_id"),
        F.count_distinct("patient_id").alias("person_records"),
    )
    person_count = F.count_distinct("person_id").alias("record_persons")
    return (
        with_group_totals(persons, ["patient_id"], person_count)
        .join(match_probabilities, "persona_id", "left")
        .select(
            "persona_id",
            "patient_id",
            "birth_year",
            "earliest_birth_year",
            "latest_birth_year",
            F.col("hospital_id").alias("usual_hospital_id"),
            "admissions",
            "person_id",
            "match_probability",
            "person_records",
            "record_persons",
        )
    )


def learn_model(
    cross_record_pairs: DataFrame, same_record_pairs: DataFrame, personas: DataFrame
) -> MatchModel:
    """Fit the model to persona pairs by expectation maximization.

    Only the counts per agreement pattern and power-of-two block size are collected to the driver.
    """
    u_probs = _estimate_chance_agreement(personas)
    size_bucket = F.coalesce(
        F.pow(2, F.round(F.log2(F.col("block_size") - 1))), F.lit(1.0)
    )
    gap_bucket = F.round(F.greatest(_birth_year_gap_weight(u_probs), F.lit(-30)))
    histogram = (
        cross_record_pairs.unionByName(same_record_pairs, allowMissingColumns=True)
        .groupBy(
            *map(_field_agrees, COMPARISON_FIELDS),
            _is_same_record(),
            size_bucket,
            gap_bucket
        )
        .count()
        .collect()
    )
    table = np.array(sorted(histogram), dtype=float).reshape(
        -1, len(COMPARISON_FIELDS) + 4
    )
    agrees, (same_record, n_candidates, gap_weight, n_pairs) = (
        table[:, :-4],
        table[:, -4:].T,
    )
    same_record = same_record > 0
    field_mask = ~np.outer(
        same_record, np.isin(COMPARISON_FIELDS, _RECORD_INVARIANT_FIELDS)
    )
    in_small_block = ~same_record & (n_candidates <= _EXPECTED_MATCHES)

    initial_m_probs = np.maximum(u_probs, 0.9)
    model = MatchModel(initial_m_probs, u_probs, match_share=0.5, record_share=0.5)
    for _ in range(_TRAINING_ITERATIONS):
        prior = np.minimum(model.match_share, _EXPECTED_MATCHES / n_candidates)
        prior = np.where(same_record, model.record_share, prior)
        weight = (model.weights(agrees) * field_mask).sum(axis=1) + gap_weight
        odds = prior / (1 - prior) * np.exp(weight)
        n_matches = n_pairs * odds / (1 + odds)
        # One pseudo-observation at the initial values keeps every estimate away from 0 and 1.
        m_probs = (n_matches @ (agrees * field_mask) + initial_m_probs) / (
            n_matches @ field_mask + 1
        )
        match_rates = (
            min(
                float((n_matches[mask].sum() + 0.5) / (n_pairs[mask].sum() + 1)),
                _MAX_PRIOR,
            )
            for mask in (in_small_block, same_record)
        )
        model = MatchModel(np.maximum(m_probs, u_probs), u_probs, *match_rates)
    return model


def _persona_struct() -> Column:
    """Pack a persona into a struct that sorts by `support`, its birth year's admission count."""
    support = F.when(F.isnotnull("birth_year"), F.col("admissions")).otherwise(0)
    return F.struct(
        support.alias("support"), "persona_id", "patient_id", *COMPARISON_FIELDS
    )


def _build_training_pairs(personas: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pair each persona (`one`) with the highest-support persona in its group (`other`)."""
    pairs = with_group_totals(personas, group_cols, F.max("one").alias("other"))
    return pairs.filter(F.col("one.persona_id") != F.col("other.persona_id"))


def _build_pairs(
    personas: DataFrame, candidates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Pair each persona (`one`) with each candidate in its group that sorts above it (`other`)."""
    pairs = personas.join(
        candidates.select(*join_keys, F.col("one").alias("other")), list(join_keys)
    )
    return pairs.filter(F.col("one") < F.col("other"))


def _build_blocks(personas: DataFrame) -> DataFrame:
    """Return one row per persona (`one`) and non-singleton block, with the `block_size`."""
    named = personas.filter(F.col("patient_name") != "")
    names = named.groupBy("patient_name").agg(F.min("persona_id").alias("name_id"))
    names = repartition_if_few_splits(materialize(names, "names"))
    exact_groups = names.select(
        "name_id", F.col("name_id").alias("hub"), F.lit(0).alias("cut")
    )
    groups = exact_groups.unionByName(
        find_one_edit_groups(names, "name_id", "patient_name")
    )
    members = named.join(names.join(groups, "name_id"), "patient_name")
    members = materialize(
        members.select(*_BLOCKING_KEY, _persona_struct().alias("one")), "blocks"
    )
    blocks = with_group_totals(members, _BLOCKING_KEY, F.count("*").alias("block_size"))
    return blocks.filter(F.col("block_size") > 1)


def _is_same_record() -> Column:
    return F.col("one.patient_id") == F.col("other.patient_id")


def _field_agrees(field: str) -> Column:
    left = F.col("one")[field]
    right = F.col("other")[field]
    agrees = F.abs(left - right) <= 1 if field == "birth_year" else left == right
    return agrees.eqNullSafe(True)


def _birth_year_gap_weight(u_probs: np.ndarray) -> Column:
    """Return the match weight adjustment for a birth year gap, based on its size and support.

    A match implies that every age of `one`, the lower-support persona, has the same error.
    """
    gap = F.abs(F.col("one.birth_year") - F.col("other.birth_year"))
    error_prob = 1 / (gap * _AGE_ERROR_NORMALIZER)
    n_typos = F.col("one.support")
    expected_typos = _AGE_TYPO_RATE * error_prob * (n_typos + F.col("other.support"))
    repeat_typo_weight = F.least(F.log(expected_typos / n_typos), F.lit(0))
    weight = (
        F.log(error_prob / _random_gap_probability(u_probs))
        + (n_typos - 1) * repeat_typo_weight
    )
    return F.when(gap > 1, weight).otherwise(0.0)


def _random_gap_probability(u_probs: np.ndarray) -> float:
    """Return the probability of any given birth year gap between two unrelated people."""
    return 2 * u_probs[COMPARISON_FIELDS.index("birth_year")] / _BIRTH_YEAR_TOLERANCE


def _estimate_chance_agreement(personas: DataFrame) -> np.ndarray:
    """Estimate each field's u probability: how often it agrees between two random personas."""
    values = personas.select(
        *(F.col(name).cast("string") for name in COMPARISON_FIELDS)
    )
    count = F.col("count").cast("double")
    u_probs = dict(
        values.unpivot([], None, "field", "value")
        .groupBy("field", "value")
        .count()
        .groupBy("field")
        .agg(
            F.sum(F.when(F.isnotnull("value"), count**2).otherwise(0))
            / F.sum(count) ** 2
        )
        .collect()
    )
    u_probs["birth_year"] = u_probs.get("birth_year", 0) * _BIRTH_YEAR_TOLERANCE
    return np.clip([u_probs.get(name, 0) for name in COMPARISON_FIELDS], 1e-6, 0.99)


def _find_match_edges(
    blocks: DataFrame, records: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    """Return the edges (`a`, `b`) whose match `probability` is at least `threshold`.

    Each persona keeps only its best edge to a different birth year, so one mistyped age cannot
    merge two people with the same name. Ties go to the candidate with the highest support.
    """
    is_small = F.col("block_size") <= _LISTED_BLOCK_SIZE
    small_blocks = blocks.filter(is_small)
    pairs = (
        _build_pairs(small_blocks, small_blocks, _BLOCKING_KEY)
        .unionByName(
            _generate_candidate_pairs(blocks.filter(~is_small), model, threshold), True
        )
        .filter(~_is_same_record())
        .unionByName(_build_pairs(records, records, ["patient_id"]), True)
    )
    is_other_year = ~_field_agrees("birth_year") & F.isnotnull("other.birth_year")
    edges = pairs.select(
        F.col("other.persona_id").alias("a"),
        F.col("one.persona_id").alias("b"),
        "other.support",
        model.probability().alias("probability"),
        is_other_year.alias("is_other_year"),
    )
    grouped_edges = edges.filter(F.col("probability") >= threshold).groupBy(
        "b", F.when(~F.col("is_other_year"), F.col("a"))
    )
    best_edge = F.max(F.struct("probability", "support", "a")).alias("best")
    return grouped_edges.agg(best_edge).select("best.probability", "best.a", "b")


def _generate_candidate_pairs(
    blocks: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    """Generate pruned pairs that yield the same cross-record matches as all pairs in `blocks`.

    Among candidates with the same birth year, more agreement or support never lowers the score. It
    is therefore enough to keep the highest-support candidate per group and year, plus the second
    for personas from the same record as the first. A record has at most one persona per year.
    """
    min_weight = math.log(threshold / (1 - threshold)) - model.prior_weight()
    values = {name: F.col("one")[name] for name in _GROUPING_FIELDS}
    required = {name: F.get("counts", i) for i, name in enumerate(_GROUPING_FIELDS)}
    rule_key = F.struct(
        *(F.when(required[name], values[name]).alias(name) for name in _GROUPING_FIELDS)
    )
    keyed = (
        blocks.select("*", F.inline(_build_agreement_rules(model)))
        .filter(F.col("best_weight") >= min_weight)
        .filter(
            all_of(
                values[name].isNotNull() | ~required[name] for name in _GROUPING_FIELDS
            )
        )
        .select(*_BLOCKING_KEY, "rule", rule_key.alias("values"), "block_size", "one")
    )
    keyed = materialize(keyed, "match-keys")
    join_keys = [*_BLOCKING_KEY, "rule", "values"]
    # Spark keeps only each group's top two rows per task before the shuffle, which limits skew.
    rank = F.row_number().over(
        Window.partitionBy(*join_keys, "one.birth_year").orderBy(F.desc("one"))
    )
    candidates = (
        keyed.withColumn("place", rank)
        .filter(F.col("place") <= 2)
        .select(*join_keys, "one")
    )
    return _build_pairs(keyed, materialize(candidates, "partners"), join_keys)


def _build_agreement_rules(model: MatchModel) -> Column:
    """Build one rule per subset of the grouping fields.

    `counts` flags the fields that must agree, and `best_weight` is the rule's maximum weight over
    all birth years.
    """
    year_idx = COMPARISON_FIELDS.index("birth_year")
    max_gap_weight = -math.log(
        2 * _AGE_ERROR_NORMALIZER * _random_gap_probability(model.by_chance)
    )
    rules = []
    for pattern in product((False, True), repeat=len(_GROUPING_FIELDS)):
        same_year_weight, other_year_weight = (
            float(model.weights(np.insert(pattern, year_idx, agrees)).sum())
            for agrees in (True, False)
        )
        best_weight = max(same_year_weight, other_year_weight + max_gap_weight)
        rules.append(dict(rule=len(rules), counts=pattern, best_weight=best_weight))
    return array_literal(
        rules, "array<struct<rule int, counts array<boolean>, best_weight double>>"
    )
