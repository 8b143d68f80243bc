"""Test the generic operators against brute-force references on random data with one hot key."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    create_df,
    physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)
from wardstar.operators import intervals, joins
from wardstar.operators.adjacency import find_adjacent_pairs
from wardstar.operators.asof import with_nearest_event
from wardstar.operators.components import with_component
from wardstar.operators.merge import merge
from wardstar.operators.near_places import EARTH_RADIUS_KM, find_proximity_edges
from wardstar.operators.near_text import find_one_edit_groups
from wardstar.operators.numbering import number_rows, number_within_groups
from wardstar.operators.pagerank import page_rank
from wardstar.operators.quantiles import exact_quantiles


@pytest.fixture
def chance():
    return random.Random(11)


def skewed_key(rng) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(1, 20)


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def group_into_sets(rows) -> set[frozenset]:
    groups = defaultdict(set)
    for member, *label in rows:
        groups[tuple(label)].add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("session", ["spark", "spread_out"])
@pytest.mark.parametrize("count", [0, 500])
def test_row_numbers_are_consecutive_and_ordered(request, chance, session, count):
    keys = chance.sample(range(10_000), count)
    df = create_df(request.getfixturevalue(session), "key int", zip(keys))
    numbered_df = number_rows(df, ["key"], "n", after=2**40)
    assert collect_sorted_rows(numbered_df, "n", "key") == list(
        enumerate(sorted(keys), start=2**40 + 1)
    )


def test_row_numbers_restart_in_each_group(spread_out, chance):
    rows = [(skewed_key(chance), position) for position in range(300)]
    key_counts = Counter()
    expected = []
    for key, position in sorted(rows):
        key_counts[key] += 1
        expected.append((key, position, key_counts[key]))
    df = create_df(spread_out, "key int, position int", rows)
    assert (
        collect_sorted_rows(number_within_groups(df, "key", ["position"], "n"))
        == expected
    )


@pytest.mark.parametrize(("limit", "broadcasts"), [(3, True), (2, False)])
def test_batch_is_broadcast_only_within_threshold(
    spread_out, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    batch_df = create_df(spread_out, "key string", zip(["a", "b", "c"]))
    new_df = joins.filter_new_rows(
        batch_df, create_df(spread_out, "key string", zip("bbBd")), "key"
    )
    assert collect_sorted_values(new_df, "key") == ["a", "c"]
    assert ("BroadcastExchange" in physical_plan(new_df)) == broadcasts


def test_merge_upserts_and_is_idempotent(spread_out):
    target = [
        (1, "a", "old", 1),
        (2, "a", None, 2),
        (7, "b", "same", 3),
        (4, "c", "kept", 4),
    ]
    target = create_df(
        spread_out, "id long, key string, value string, fixed int", target
    )
    source = [("a", None, 9), ("b", "same", 9), ("d", "new", 9)]
    source = create_df(spread_out, "key string, value string, fixed int", source)

    merged_df = merge(target, source, "key", ["value"], "id")
    assert collect_sorted_rows(merged_df) == [
        (1, "a", None, 1, "updated"),
        (2, "a", None, 2, "unchanged"),
        (4, "c", "kept", 4, "unchanged"),
        (7, "b", "same", 3, "unchanged"),
        (8, "d", "new", 9, "inserted"),
    ]
    rerun_df = merge(merged_df.drop("change_type"), source, "key", ["value"], "id")
    assert collect_sorted_values(rerun_df, "change_type") == ["unchanged"] * 5


@pytest.mark.parametrize("chunk_bits", [0, 2, 12])
def test_adjacent_pairs_span_chunk_boundaries(spread_out, chance, chunk_bits):
    rows = [(skewed_key(chance), position) for position in range(300)]
    expected = [
        (a[1], b[1]) for a, b in pairwise(sorted(rows)) if a[0] == b[0] and b[1] % 2
    ]
    is_odd = F.col("second.position") % 2 == 1
    df = create_df(spread_out, "key int, position int", rows)
    pairs_df = find_adjacent_pairs(df, "key", ["position"], is_odd, chunk_bits)
    assert collect_sorted_rows(pairs_df, "first.position", "second.position") == sorted(
        expected
    )


@pytest.mark.parametrize(("looking", "sign"), [("back", -1), ("ahead", 1)])
def test_asof_join_finds_nearest_event_across_blocks(spread_out, chance, looking, sign):
    probes, events = (
        {
            (skewed_key(chance) % 3, chance.randrange(-20_000, -19_600))
            for _ in range(200)
        }
        for _ in range(2)
    )

    def find_nearest_event(key, start):
        candidate_days = (start + sign * distance for distance in range(1, 6))
        return next(
            (day(offset) for offset in candidate_days if (key, offset) in events), None
        )

    def to_df(rows):
        return create_df(
            spread_out, "key int, day date", [(key, day(n)) for key, n in rows]
        )

    result_df = with_nearest_event(to_df(probes), to_df(events), "key", 5, looking)
    assert collect_sorted_rows(result_df, "key", "day", "event.day") == [
        (key, day(start), find_nearest_event(key, start))
        for key, start in sorted(probes)
    ]


def test_sweep_line_counts_match_daily_expansion(spread_out, chance):
    starts = [(skewed_key(chance), chance.randrange(60)) for _ in range(200)]
    spans = [(key, start, start + chance.randrange(-2, 12)) for key, start in starts]
    daily_counts = Counter(
        (key, day(n)) for key, start, stop in spans for n in range(start, stop)
    )
    rows = [(key, day(start), day(stop)) for key, start, stop in [*spans, (1, 3, None)]]
    df = create_df(spread_out, "key int, start date, stop date", rows)

    depth_df = intervals.compute_daily_depth(df, ["key"])
    assert collect_sorted_rows(depth_df) == sorted(
        (*key_day, count) for key_day, count in daily_counts.items()
    )
    trimmed_depth_df = intervals.compute_daily_depth(
        intervals.trim_overlaps(df, ["key"]), ["key"]
    )
    assert collect_sorted_rows(trimmed_depth_df) == sorted(
        (*key_day, 1) for key_day in daily_counts
    )


def test_quantiles_are_exact(spread_out, chance):
    rows = [
        (skewed_key(chance), chance.choice([7, chance.randint(-99, 99)]))
        for _ in range(400)
    ]
    quantiles = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    values_by_key = defaultdict(list)
    for key, value in sorted(rows):
        values_by_key[key].append(value)

    df = create_df(spread_out, "key int, value int", rows)
    assert collect_sorted_rows(
        exact_quantiles(df, "key", "value", quantiles, bucket_width=10)
    ) == [
        (key, *(group[math.ceil(q * len(group)) - 1] for q in quantiles.values()))
        for key, group in values_by_key.items()
    ]


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_path_star_and_random_graphs(
    spark, chance, links_per_task
):
    nodes = range(-50, 400)
    edges = [*pairwise(range(-50, 100)), *((199, leaf) for leaf in range(100, 200))]
    edges += [tuple(chance.choices(range(200, 400), k=2)) for _ in range(120)]
    components_df = with_component(
        create_df(spark, "node long", zip(nodes)),
        "node",
        create_df(spark, "a long, b long", edges),
        links_per_task,
    )
    assert group_into_sets(collect_sorted_rows(components_df)) == reference_components(
        nodes, edges
    )


def test_strings_share_group_iff_edit_distance_is_one(spread_out, chance):
    texts = sorted(
        {"".join(chance.choices("ab𝒳 ", k=chance.randrange(6))) for _ in range(200)}
    )

    def get_deletions(text):
        return [text[:i] + text[i + 1 :] for i in range(len(text))]

    def is_one_edit_apart(a, b):
        return (
            a in get_deletions(b)
            or b in get_deletions(a)
            or any(x == y for x, y in zip(get_deletions(a), get_deletions(b)))
        )

    df = create_df(spread_out, "node long, text string", enumerate(texts))
    groups = group_into_sets(
        collect_sorted_rows(
            find_one_edit_groups(df, "node", "text"), "node", "hub", "cut"
        )
    )
    actual_pairs = {
        (texts[a], texts[b])
        for group in groups
        for a, b in combinations(sorted(group), 2)
    }
    assert actual_pairs == {
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    }


def test_proximity_components_match_brute_force_including_pole_and_antimeridian(
    spark, chance
):
    points = [(chance.uniform(38, 44), chance.uniform(-80, -72)) for _ in range(150)]
    points += [(chance.uniform(88.5, 90), chance.uniform(-180, 180)) for _ in range(30)]
    points += [
        (chance.uniform(0, 3), sign * chance.uniform(179, 180)) for sign in (-1, 1) * 15
    ]
    points += [(40.0, -75.0)] * 100

    def haversine_km(point1, point2):
        (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (point1, point2))
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
        half_chord = math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)
        return 2 * EARTH_RADIUS_KM * math.asin(half_chord)

    nodes = range(len(points))
    nearby_pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if haversine_km(points[a], points[b]) <= 50
    ]
    df = create_df(
        spark, "node long, north double, east double", [(n, *points[n]) for n in nodes]
    )
    edges = collect_sorted_rows(
        find_proximity_edges(df, "node", "north", "east", km=50)
    )
    assert reference_components(nodes, edges) == reference_components(
        nodes, nearby_pairs
    )
    assert len(edges) < 3 * len(points) < len(nearby_pairs)


def test_page_rank_matches_reference_power_iteration(spark):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 3, 2),
        (3, 1, 1),
        (3, 4, 5),
        (5, 4, 1),
        (5, 5, 2),
    ]
    nodes = range(1, 6)
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 5)
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes if not out_weights[node]) / 5
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / 5 + 0.85 * contributions[node] for node in nodes}

    ranks_df = page_rank(
        create_df(spark, "source long, target long, weight long", edges), iterations=7
    )
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(scores)
