"""Exact radius searches that avoid all-pairs comparisons in dense areas.

Centres are joined to the points in nearby grid cells, which takes a single join if no cell is dense.
A dense cell is tested by the bounding box of its points instead. If the box is outside the radius the cell is
pruned, and if it is fully inside the cell is counted in one step. Otherwise the cell is subdivided
recursively until each child holds few points or a single location.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from shortlist.functions.geo import (
    AXES,
    arc_length,
    chord_length,
    has_valid_coordinates,
    position,
)
from shortlist.functions.records import DEFAULT_TOP_K
from shortlist.operators.components import connected_components
from shortlist.operators.joins import skew_join
from shortlist.operators.ranking import top_k
from shortlist.workspace import materialize

# Point counts above which a top-level grid cell and a child cell, respectively, are considered dense.
CELL_CAPACITY = 1_024
PART_CAPACITY = 128
SPLIT_FACTOR = 4
# After this many splits a cell is far smaller than the coordinate precision.
MAX_SPLITS = 16


def with_cartesian_position(
    df: DataFrame, lat_col: str = "latitude", lon_col: str = "longitude"
) -> DataFrame:
    """Keep rows with valid coordinates and add their Cartesian position as ``x``, ``y`` and ``z``."""
    coordinates = col(lat_col), col(lon_col)
    return df.filter(has_valid_coordinates(*coordinates)).withColumns(
        position(*coordinates)
    )


def grid_cell(cell_size_m: float) -> Column:
    """Return the cubic grid cell that contains a row's position."""
    return struct(*(floor(col(axis) / cell_size_m).alias(axis) for axis in AXES))


def explode_nearby_cells(
    df: DataFrame, cell_size_m: float, radius_m: float
) -> DataFrame:
    """Explode each row into one per ``cell`` within ``radius_m`` of its position along every axis."""
    # Pad by a millimetre to allow for floating-point error.
    radius_m += 0.001
    for axis in AXES:
        bounds = (
            floor((col(axis) + offset) / cell_size_m)
            for offset in (-radius_m, radius_m)
        )
        df = df.withColumn(f"cell_{axis}", explode(sequence(*bounds)))
    cell = struct(*(col(f"cell_{axis}").alias(axis) for axis in AXES))
    return df.withColumn("cell", cell).drop(*(f"cell_{axis}" for axis in AXES))


def _squared_distance(offset_sql: str) -> Column:
    """Build a squared distance from a SQL template for the offset along axis ``{0}``."""
    return expr(
        " + ".join(
            f"({offset_sql.format(axis)}) * ({offset_sql.format(axis)})"
            for axis in AXES
        )
    )


def _column_or_default(df: DataFrame, name: str, default: Column) -> Column:
    return (col(name) if name in df.columns else default).alias(name)


class PointIndex:
    """A spatial index for fixed-radius searches.

    Points have a ``place_link``, a position, and optionally a ``score`` and a ``label``. Centres have a
    unique ``centre``, a position, and optionally a ``score_above``. A centre matches the points within the
    radius that have the same values in ``match_cols`` and score higher than its ``score_above``.
    """

    def __init__(
        self,
        points: DataFrame,
        radius_m: float,
        match_cols: Sequence[str] = (),
        capacity: int = CELL_CAPACITY,
    ):
        self._same = list(match_cols)
        self._key = [*match_cols, "cell"]
        self._reach = chord_length(radius_m)
        self._part_capacity = max(min(capacity, PART_CAPACITY), DEFAULT_TOP_K)
        self._sparse = points.select(
            *match_cols,
            *AXES,
            "place_link",
            _column_or_default(points, "score", lit(0.0)),
            _column_or_default(points, "label", lit("")),
            lit(1).cast("long").alias("weight"),
            self._cell(0, lit("")).alias("cell"),
        )
        self._dense = None
        dense_cells = (
            self._sparse.groupBy(*self._key)
            .count()
            .filter(col("count") > capacity)
            .drop("count")
        )
        if not dense_cells.isEmpty():
            dense_cells = materialize(dense_cells, "crowded-cells")
            dense_points = self._merge_copies(
                self._join(self._sparse, dense_cells, "left_semi", "place_link")
            )
            self._dense = materialize(dense_points, "dense-points")
            self._sparse = self._join(
                self._sparse, dense_cells, "left_anti", "place_link"
            )

    def count(self, centres: DataFrame, per_label: bool = False) -> DataFrame:
        """Count matching points as ``n`` per ``centre``, and optionally per ``label``. Zero counts are omitted."""
        keys = ["centre", "label"] if per_label else ["centre"]
        split_key = concat_ws(
            ":", *keys[1:], *(["score"] if "score_above" in centres.columns else [])
        )
        all_match = (col("most_gap") <= self._reach**2) & expr(
            "min_score > score_above"
        )

        visits = self._first_visits(centres)
        matches = [self._pairs(visits, self._sparse)]
        for cells, leaf_points in self._descend(
            visits, split_key, lambda cells: cells.withColumn("is_open", ~all_match)
        ):
            matches += [
                cells.filter("NOT is_open"),
                self._pairs(
                    cells.filter("is_open").select(*visits.columns), leaf_points
                ),
            ]
        counts = reduce(DataFrame.union, (df.select(*keys, "weight") for df in matches))
        return counts.groupBy(*keys).agg(F.sum("weight").alias("n"))

    def best(self, centres: DataFrame, k: int, by_score: bool = False) -> DataFrame:
        """Return the top ``k`` points per ``centre``, with ``rank_no``, ``place_link``, ``score`` and ``distance_m``.

        Points are ordered by descending score if ``by_score`` is set, then by distance, then by link. A cell
        guaranteed to hold ``k`` matches sets a bound, ``limit``, that is used to prune worse cells.
        """
        if k > DEFAULT_TOP_K:
            raise ValueError(
                f"The index can tell apart only the {DEFAULT_TOP_K} best points of one spot."
            )

        def sort_key(score_col: str, distance_col: str) -> Column:
            return struct(
                (-col(score_col) if by_score else lit(0.0)).alias("cost"),
                col(distance_col).alias("gap"),
            )

        def prune_by_bound(cells: DataFrame) -> DataFrame:
            has_k_matches = (col("most_gap") <= self._reach**2) & expr(
                f"IF(min_score > score_above, weight, 1) >= {k}"
            )
            bound = F.min(when(has_k_matches, sort_key("min_score", "most_gap"))).over(
                Window.partitionBy("centre")
            )
            within_bound = sort_key("max_score", "least_gap") <= col("limit")
            bounded = cells.filter(within_bound).withColumn(
                "limit", least("limit", bound)
            )
            return bounded.filter(within_bound).withColumn("is_open", lit(True))

        visits = self._first_visits(centres).withColumn(
            "limit", expr("struct(double('inf') AS cost, 0d AS gap)")
        )
        matches = [self._pairs(visits, self._sparse)]
        for cells, leaf_points in self._descend(
            visits, col("score") if by_score else lit(""), prune_by_bound
        ):
            pairs = self._pairs(cells.select(*visits.columns), leaf_points)
            matches.append(pairs.filter(sort_key("score", "gap") <= col("limit")))
        candidates = reduce(
            DataFrame.union,
            (pairs.select("centre", "place_link", "score", "gap") for pairs in matches),
        )
        ranked = top_k(
            candidates,
            ["centre"],
            [*([desc("score")] if by_score else []), "gap", "place_link"],
            k,
        )
        return ranked.withColumn("distance_m", arc_length(sqrt("gap"))).drop("gap")

    def _cell(self, level: int, split_key: Column) -> Column:
        """Return a point's cell after ``level`` splits. Points that differ in ``split_key`` never share a cell."""
        return grid_cell(2 * self._reach / SPLIT_FACTOR**level).withField(
            "part", split_key.cast("string")
        )

    def _join(
        self, left: DataFrame, right: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        return skew_join(
            left, right, self._key, how, spread_by=[spread_by], rows_per_salt=1_000
        )

    def _merge_copies(self, points: DataFrame) -> DataFrame:
        """Keep the top points of each duplicate group that no split can separate; the first gets the total weight."""
        dedup_keys = [*self._same, *AXES, "score", "label"]
        counts = points.groupBy(*dedup_keys).agg(F.count("*").alias("total"))
        top_points = top_k(points, dedup_keys, ["place_link"], DEFAULT_TOP_K).join(
            counts, dedup_keys
        )
        return top_points.withColumn("weight", expr("IF(rank_no = 1, total, 0)")).drop(
            "rank_no", "total"
        )

    def _first_visits(self, centres: DataFrame) -> DataFrame:
        """Pair each centre with the top-level cells it must visit. The cell size equals the search diameter."""
        return explode_nearby_cells(centres, 2 * self._reach, self._reach).select(
            "centre",
            *self._same,
            col("cell").withField("part", lit("")).alias("cell"),
            *(col(axis).alias(f"centre_{axis}") for axis in AXES),
            _column_or_default(centres, "score_above", lit(float("-inf"))),
        )

    def _pairs(self, visits: DataFrame, points: DataFrame) -> DataFrame:
        pairs = self._join(visits, points, "inner", "centre").withColumn(
            "gap", _squared_distance("{0} - centre_{0}")
        )
        return pairs.filter(
            (col("gap") <= self._reach**2) & expr("score > score_above")
        )

    def _descend(
        self,
        visits: DataFrame,
        split_key: Column,
        prune: Callable[[DataFrame], DataFrame],
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Traverse dense cells by level, yielding the in-range visits (centre-cell pairs) and the leaf cells' points.

        ``prune`` may drop visits, and sets ``is_open`` to flag those whose cell must be expanded.
        """
        points = self._dense
        bounds = [
            expr(f"{agg}({name}) AS {agg}_{name}")
            for name in (*AXES, "score")
            for agg in ("min", "max")
        ]
        is_single_location = expr(
            " AND ".join(f"min({axis}) = max({axis})" for axis in AXES)
        )
        for level in range(0 if points is None else MAX_SPLITS + 1):
            points = points.withColumn("child", self._cell(level, split_key))
            is_leaf = (
                (F.count("*") <= self._part_capacity)
                | is_single_location
                | lit(level == MAX_SPLITS)
            )
            cells = points.groupBy(*self._key, "child").agg(
                is_leaf.alias("is_leaf"),
                F.sum("weight").alias("weight"),
                F.min("label").alias("label"),
                *bounds,
            )
            cells = materialize(cells, "cells")
            child_visits = _descend_to_child_cells(
                self._join(visits, cells, "inner", "centre")
            ).withColumns(
                {
                    "least_gap": _squared_distance(
                        "greatest(min_{0} - centre_{0}, centre_{0} - max_{0}, 0d)"
                    ),
                    "most_gap": _squared_distance(
                        "greatest(max_{0} - centre_{0}, centre_{0} - min_{0})"
                    ),
                }
            )
            in_range = child_visits.filter(
                (col("least_gap") <= self._reach**2) & expr("max_score > score_above")
            )
            candidates = prune(in_range).select(
                *visits.columns, "is_open", "is_leaf", "label", "weight"
            )
            candidates = materialize(candidates, "visits")
            leaf_flags = _descend_to_child_cells(cells).select(*self._key, "is_leaf")
            points = materialize(
                self._join(
                    _descend_to_child_cells(points), leaf_flags, "inner", "place_link"
                ),
                "points",
            )
            yield candidates.filter("is_leaf OR NOT is_open"), points.filter("is_leaf")

            visits = candidates.filter("is_open AND NOT is_leaf").select(
                *visits.columns
            )
            points = points.filter("NOT is_leaf").drop("is_leaf")
            if visits.isEmpty():
                return


def _descend_to_child_cells(df: DataFrame) -> DataFrame:
    return df.drop("cell").withColumnRenamed("child", "cell")


def group_by_proximity(
    points: DataFrame,
    radius_m: float,
    match_cols: Sequence[str] = (),
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Find connected components of neighbours: points within ``radius_m`` that have equal ``match_cols``.

    Returns ``node``, a place link, and ``component``, the smallest link in its component; isolated points are
    omitted. All points in a small enough cell are neighbours, so each point needs only one edge per such
    cell, however many neighbours it has there.
    """
    with_cells = points.withColumn("cell", grid_cell(chord_length(radius_m) / 2))
    cell_keys = [*match_cols, "cell"]
    representatives = with_cells.groupBy(*cell_keys).agg(
        F.min("place_link").alias("label")
    )
    labelled = skew_join(
        with_cells, representatives, cell_keys, "inner", spread_by=["place_link"]
    )
    labelled = materialize(
        labelled.select(*match_cols, *AXES, "place_link", "label"), "labelled"
    )
    centres = labelled.withColumn("centre", struct("place_link", "label"))
    neighbour_counts = PointIndex(labelled, radius_m, match_cols, capacity).count(
        centres, per_label=True
    )
    # Each point connects to its cell's representative, and edges between cells connect their representatives.
    cell_edges = neighbour_counts.selectExpr("centre.label AS a", "label AS b")
    return connected_components(
        cell_edges.union(labelled.select("place_link", "label"))
    )
