"""Exact radius aggregations and density-based clustering on geographic coordinates.

A *site* is a distinct `latitude` and `longitude`, in degrees. Sites are converted to 3D Cartesian
coordinates, where great-circle distance increases monotonically with Euclidean distance, so a single
cubic grid covers the globe with no special cases at the poles or the antimeridian.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    radians,
    sin,
    sqrt,
    struct,
    to_json,
    when,
)

from platewatch.operators.components import connected_components
from platewatch.operators.joins import find_hot_keys_from_counts, salted_lookup_join
from platewatch.operators.partitioning import repartition_if_small
from platewatch.operators.records import union_batches
from platewatch.storage.workspace import materialize

EARTH_RADIUS_METRES = 6_371_000
COORDINATE_COLUMNS = ("latitude", "longitude")

# Cells with more sites than this are subdivided to avoid pairwise comparisons.
SITES_PER_CELL = 64

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4

# A bounding box exceeding the radius by less than this, in metres, counts as inside, so subdivision always terminates.
_DISTANCE_TOLERANCE = 1e-7


def totals_within(
    centres: DataFrame,
    sites: DataFrame,
    radius_metres: float,
    sum_columns: Sequence[str],
    by: Sequence[str] = (),
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Sum `sum_columns` over the sites at most `radius_metres` from each centre.

    With `by`, the result has one row per centre and distinct combination of those columns among its sites.
    Centres with no site in range are omitted. Both inputs are read more than once and should be materialized.

    Centres are compared with individual sites only in sparse cells. Dense cells are subdivided, and each
    subcell is aggregated whole if it lies inside the radius, pruned if it lies outside, and searched
    further only if it intersects the boundary. This avoids a pairwise join in dense areas.
    """
    chord_radius = _chord_length(radius_metres)
    cell_size = 2 * chord_radius
    probes = (
        _add_cartesian_coordinates(
            repartition_if_small(
                centres.select(*COORDINATE_COLUMNS), *COORDINATE_COLUMNS
            )
        )
        .withColumnsRenamed({axis: f"centre_{axis}" for axis in _AXES})
        .withColumn("cell", explode(_neighbour_cells(cell_size)))
    )
    targets = _add_cartesian_coordinates(sites).select(
        *_AXES, *by, *sum_columns, _grid_cell(cell_size).alias("cell")
    )
    match_batches = []
    while True:
        dense_cells = materialize(
            targets.groupBy("cell")
            .count()
            .filter(col("count") > sites_per_cell)
            .select("cell")
        )
        if dense_cells.isEmpty() or probes.isEmpty():
            match_batches.append(_join_nearby_sites(probes, targets, chord_radius))
            break
        match_batches.append(
            _join_nearby_sites(
                probes, targets.join(dense_cells, "cell", "anti"), chord_radius
            )
        )
        cell_size /= _SPLITS_PER_AXIS
        subcell_sites = materialize(
            targets.join(dense_cells, "cell", "semi").withColumn(
                "part", struct(_grid_cell(cell_size), *by)
            )
        )
        candidates = salted_lookup_join(
            probes,
            materialize(_aggregate_bounding_boxes(subcell_sites, by, sum_columns)),
            ["cell"],
            spread_by=COORDINATE_COLUMNS,
        )
        min_distance, max_distance = _distances_to_box()
        boundary_cell = when(
            max_distance > chord_radius + _DISTANCE_TOLERANCE, col("part")
        )
        # Subcells fully inside the radius get a null cell, so they are summed before the shuffle.
        overlaps = (
            candidates.dropna(subset="part")
            .filter(min_distance <= chord_radius)
            .withColumn("cell", boundary_cell)
        )
        overlaps = materialize(
            overlaps.groupBy(*probes.columns, *by).agg(
                *[F.sum(name).alias(name) for name in sum_columns]
            )
        )
        match_batches.append(overlaps.filter(isnull("cell")))
        probes = overlaps.dropna(subset="cell").select(*probes.columns)
        targets = subcell_sites.withColumn("cell", col("part")).drop("part")
    matches = union_batches(
        batch.select(*COORDINATE_COLUMNS, *by, *sum_columns) for batch in match_batches
    )
    return matches.groupBy(*COORDINATE_COLUMNS, *by).agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )


def density_clusters(
    points: DataFrame, key: str, radius_metres: float, min_points: int
) -> DataFrame:
    """Cluster points with DBSCAN (Ester et al., 1996), independently of row order.

    Each point gets a `role`: 'core' if at least `min_points` points, including itself, are within the radius,
    otherwise 'border' if a core point is within the radius, otherwise 'noise'. Neighbouring core points share
    a cluster, whose `cluster_id` is their minimum key. A border point takes the minimum `cluster_id` in range.

    Space is divided into blocks small enough that all points in a block are neighbours (Gan and Tao, 2015). A
    block with at least `min_points` points contains only core points, and one neighbouring core pair connects
    two blocks. Few points in dense areas therefore need a radius query, and the work scales linearly.
    """
    points = materialize(points.select(key, *COORDINATE_COLUMNS))
    sites = _add_cartesian_coordinates(
        points.groupBy(*COORDINATE_COLUMNS).agg(
            count("*").alias("points"), F.min(key).alias("lowest_key")
        )
    )
    sites = materialize(
        sites.withColumn(
            "block", to_json(_grid_cell(_chord_length(radius_metres) / math.sqrt(3)))
        )
    )
    blocks = sites.groupBy("block").agg((F.sum("points") < min_points).alias("is_thin"))
    sparse_sites = materialize(
        salted_lookup_join(sites, blocks, ["block"], spread_by=COORDINATE_COLUMNS)
        .filter("is_thin")
        .select(*COORDINATE_COLUMNS)
    )
    neighbour_counts = totals_within(sparse_sites, sites, radius_metres, ["points"])
    non_core_sites = materialize(
        neighbour_counts.filter(col("points") < min_points).select(*COORDINATE_COLUMNS)
    )
    core_sites = materialize(
        sites.join(non_core_sites, list(COORDINATE_COLUMNS), "anti")
    )

    border_sites = totals_within(
        non_core_sites, core_sites, radius_metres, ["points"], by=["block"]
    )
    site_blocks = union_batches(
        df.select(*COORDINATE_COLUMNS, "block", lit(role).alias("role"))
        for role, df in (("core", core_sites), ("border", border_sites))
    )
    members = materialize(
        salted_lookup_join(
            materialize(site_blocks),
            _assign_block_clusters(core_sites, radius_metres),
            ["block"],
            spread_by=COORDINATE_COLUMNS,
        )
        .groupBy(*COORDINATE_COLUMNS, "role")
        .agg(F.min("cluster_id").alias("cluster_id"))
        .join(sites.select(*COORDINATE_COLUMNS, "points"), list(COORDINATE_COLUMNS))
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.sum("points").alias("cluster_size")
    )
    members_with_size = salted_lookup_join(
        members, cluster_sizes, ["cluster_id"], spread_by=COORDINATE_COLUMNS
    )
    labelled_points = salted_lookup_join(
        points,
        members_with_size,
        COORDINATE_COLUMNS,
        spread_by=[key],
        hot=find_hot_keys_from_counts(sites, COORDINATE_COLUMNS, "points"),
    )
    return labelled_points.select(
        key, coalesce("role", lit("noise")).alias("role"), "cluster_id", "cluster_size"
    )


def _assign_block_clusters(core_sites: DataFrame, radius_metres: float) -> DataFrame:
    """Return the `cluster_id` of each block of core sites.

    The first pass runs a radius query from one representative per block, which finds nearly all edges in
    dense areas. The second pass queries only core sites that may neighbour a block in another component.
    """

    def find_block_edges(query_sites: DataFrame) -> DataFrame:
        neighbour_blocks = totals_within(
            query_sites, core_sites, radius_metres, ["points"], by=["block"]
        )
        return neighbour_blocks.join(
            query_sites.withColumnRenamed("block", "own_block"),
            list(COORDINATE_COLUMNS),
        ).select("own_block", "block")

    representative = min_by(struct(*COORDINATE_COLUMNS), "lowest_key").alias("scout")
    blocks = materialize(
        core_sites.groupBy("block").agg(
            F.min("lowest_key").alias("lowest_key"),
            representative,
            *_bounding_box_aggregates(),
        )
    )
    components = connected_components(
        find_block_edges(blocks.select("block", "scout.*"))
    ).toDF("block", "component")
    candidate_sites = materialize(
        _find_cores_near_other_components(
            core_sites, blocks.join(components, "block"), _chord_length(radius_metres)
        )
    )
    if not candidate_sites.isEmpty():
        components = connected_components(
            components.union(find_block_edges(candidate_sites))
        ).toDF("block", "component")
    component_keys = blocks.select("block", "lowest_key").join(components, "block")
    cluster_ids = component_keys.groupBy("component").agg(
        F.min("lowest_key").alias("cluster_id")
    )
    return salted_lookup_join(
        components, cluster_ids, ["component"], spread_by=["block"]
    ).select("block", "cluster_id")


def _find_cores_near_other_components(
    core_sites: DataFrame, blocks: DataFrame, reach: float
) -> DataFrame:
    """Return core sites within `reach` of the bounding box of a block in another component. Each cell contains few blocks."""
    cell_size = 4 * reach
    corners = blocks.select(
        "block",
        "component",
        *[col(f"low_{axis}").alias(f"centre_{axis}") for axis in _AXES],
    )
    probes = corners.select(
        "block",
        col("component").alias("own"),
        explode(_neighbour_cells(cell_size)).alias("cell"),
    )
    boxes = blocks.withColumns({axis: col(f"low_{axis}") for axis in _AXES}).withColumn(
        "cell", _grid_cell(cell_size)
    )
    other_component_boxes = probes.join(boxes.drop("block"), "cell").filter(
        col("own") != col("component")
    )
    centres = core_sites.select(
        "block",
        *COORDINATE_COLUMNS,
        *[col(axis).alias(f"centre_{axis}") for axis in _AXES],
    )
    candidates = salted_lookup_join(
        centres, other_component_boxes, ["block"], spread_by=COORDINATE_COLUMNS
    )
    return (
        candidates.dropna(subset="component")
        .filter(_distances_to_box()[0] <= reach)
        .select("block", *COORDINATE_COLUMNS)
        .distinct()
    )


def _chord_length(arc_metres: float) -> float:
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def _add_cartesian_coordinates(sites: DataFrame) -> DataFrame:
    """Add `x`, `y` and `z`, in metres from the centre of the Earth."""
    latitude, longitude = map(radians, COORDINATE_COLUMNS)
    polar_axis_distance = cos(latitude) * EARTH_RADIUS_METRES
    return sites.withColumns(
        {
            "x": polar_axis_distance * cos(longitude),
            "y": polar_axis_distance * sin(longitude),
            "z": sin(latitude) * EARTH_RADIUS_METRES,
        }
    )


def _grid_cell(cell_size: float) -> Column:
    return struct(*[floor(col(axis) / cell_size).alias(axis) for axis in _AXES])


def _neighbour_cells(cell_size: float) -> Column:
    """Return the eight cells that a sphere around the centre can intersect, if its diameter is at most `cell_size`."""
    min_indices = {
        axis: floor(col(f"centre_{axis}") / cell_size - 0.5) for axis in _AXES
    }
    axis_indices = [
        (index.alias(axis), (index + 1).alias(axis))
        for axis, index in min_indices.items()
    ]
    return array(
        *[struct(*cell_indices) for cell_indices in itertools.product(*axis_indices)]
    )


def _join_nearby_sites(
    probes: DataFrame, targets: DataFrame, reach: float
) -> DataFrame:
    distance = _euclidean_norm([col(axis) - col(f"centre_{axis}") for axis in _AXES])
    return probes.join(targets, "cell").filter(distance <= reach)


def _aggregate_bounding_boxes(
    subcell_sites: DataFrame, by: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Compute the bounding box and totals of each subcell."""
    return subcell_sites.groupBy("cell", "part", *by).agg(
        *_bounding_box_aggregates(), *[F.sum(name).alias(name) for name in sum_columns]
    )


def _bounding_box_aggregates() -> list[Column]:
    return [
        agg_func(axis).alias(f"{prefix}_{axis}")
        for prefix, agg_func in (("low", F.min), ("high", F.max))
        for axis in _AXES
    ]


def _distances_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum distances from the centre to the bounding box."""
    axis_offsets = [
        (
            col(f"low_{axis}") - col(f"centre_{axis}"),
            col(f"centre_{axis}") - col(f"high_{axis}"),
        )
        for axis in _AXES
    ]
    return _euclidean_norm(
        [greatest(*offsets, lit(0.0)) for offsets in axis_offsets]
    ), _euclidean_norm([least(*offsets) for offsets in axis_offsets])


def _euclidean_norm(vector: Sequence[Column]) -> Column:
    return sqrt(sum(component * component for component in vector))
