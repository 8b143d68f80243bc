"""Build a proximity graph of locations within a given great-circle distance."""

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.tuning import array_literal
from wardstar.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Between sqrt(3) and 2, so the search radius covers a cell's diagonal but spans at most two cells.
_CELLS_PER_RADIUS = 1.8


class _BoxColumns(NamedTuple):
    """Column names for the minimum and maximum corners of a bounding box."""

    low: str
    high: str


_CELL_BOX = _BoxColumns("low", "high")
_OTHER_BOX = _BoxColumns("other_low", "other_high")


def find_proximity_edges(
    locations: DataFrame, node_col: str, lat_col: str, lon_col: str, km: float
) -> DataFrame:
    """Return edges `a`, `b` with the same connectivity as linking all pairs at most `km` apart.

    Locations are mapped onto the unit sphere to avoid discontinuities at the poles and the date
    line, then bucketed into cubic grid cells small enough that all points in a cell are in range
    of each other. Two nearby cells need only one edge. Their bounding boxes and hub points usually
    determine whether it exists; otherwise the points in range of the other cell's bounding box
    are compared directly.
    """
    radius = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
    cells_per_unit = _CELLS_PER_RADIUS / radius
    # A cell id is a flattened grid index: moving one cell along an axis adds that axis's stride.
    grid_width = 2 * math.ceil(cells_per_unit) + 6
    strides = (grid_width * grid_width, grid_width, 1)

    lat, lon = F.radians(lat_col), F.radians(lon_col)
    coords = dict(x=F.cos(lat) * F.cos(lon), y=F.cos(lat) * F.sin(lon), z=F.sin(lat))
    cell_id = sum(
        F.floor(F.col(a) * cells_per_unit) * stride for a, stride in zip(_AXES, strides)
    )
    points = locations.withColumns(coords).select(
        node_col, cell_id.alias("cell"), F.struct(*_AXES).alias("point")
    )
    cells = materialize(_summarize_cells(points, node_col), "cells")
    pairs = materialize(_find_nearby_cells(cells, strides, radius), "cell-pairs")

    hubs_in_range = _is_within_distance(
        radius, _as_box("hub_point"), _as_box("other_hub_point")
    )
    verified_pairs = _filter_pairs_with_close_points(
        pairs.filter(~hubs_in_range), points, radius
    )
    inter_cell_edges = (
        pairs.filter(hubs_in_range).select("hub", "other_hub").union(verified_pairs)
    )
    intra_cell_edges = points.join(cells, "cell").select("hub", node_col)
    return intra_cell_edges.union(inter_cell_edges).toDF("a", "b")


def _summarize_cells(points: DataFrame, node_col: str) -> DataFrame:
    """Compute each cell's `hub` (its lowest node id) and the bounding box of its points."""
    return points.groupBy("cell").agg(
        F.min(node_col).alias("hub"),
        F.min_by("point", node_col).alias("hub_point"),
        F.struct(*(F.min(f"point.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(f"point.{axis}").alias(axis) for axis in _AXES)).alias("high"),
    )


def _find_nearby_cells(
    cells: DataFrame, strides: Sequence[int], radius: float
) -> DataFrame:
    """Pair each cell with the higher-id cells (`other_*`) whose bounding box is within `radius`."""
    offsets = (
        math.sumprod(delta, strides) for delta in product(range(-2, 3), repeat=3)
    )
    positive_offsets = array_literal(
        [offset for offset in offsets if offset > 0], "array<long>"
    )
    return (
        cells.withColumn("step", F.explode(positive_offsets))
        .withColumn("other_cell", F.col("cell") + F.col("step"))
        .join(cells.toDF(*(f"other_{name}" for name in cells.columns)), "other_cell")
        .filter(_is_within_distance(radius, _CELL_BOX, _OTHER_BOX))
    )


def _filter_pairs_with_close_points(
    pairs: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Return the hubs of cell pairs where a point in one is within `radius` of one in the other."""
    unique_points = points.select("cell", "point").distinct()
    left = pairs.join(unique_points, "cell").filter(
        _is_within_distance(radius, _as_box("point"), _OTHER_BOX)
    )
    right = (
        pairs.join(unique_points.toDF("other_cell", "partner"), "other_cell")
        .filter(_is_within_distance(radius, _as_box("partner"), _CELL_BOX))
        .select(
            F.col("hub").alias("from_hub"),
            F.col("other_hub").alias("to_hub"),
            "partner",
        )
    )
    is_same_pair = (F.col("hub") == F.col("from_hub")) & (
        F.col("other_hub") == F.col("to_hub")
    )
    is_in_range = _is_within_distance(radius, _as_box("point"), _as_box("partner"))
    return left.join(right, is_same_pair & is_in_range, "left_semi").select(
        "hub", "other_hub"
    )


def _as_box(point_col: str) -> _BoxColumns:
    return _BoxColumns(point_col, point_col)


def _is_within_distance(radius: float, left: _BoxColumns, right: _BoxColumns) -> Column:
    """Check whether the minimum distance between two bounding boxes is at most `radius`."""
    gaps = (
        f"greatest({left.low}.{a} - {right.high}.{a}, {right.low}.{a} - {left.high}.{a}, 0)"
        for a in _AXES
    )
    return F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= radius * radius
