"""Test the generic operators against brute-force references, mostly on data skewed by one hot key."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from platewatch.errors import DataError
from platewatch.operators import columns, ordered, profiling, ranking, records, spatial
from platewatch.operators.components import connected_components
from platewatch.operators.duplicates import drop_copies
from platewatch.operators.itemsets import find_frequent_itemsets
from platewatch.operators.joins import broadcast_if_small, salted_lookup_join
from platewatch.operators.spatial import (
    EARTH_RADIUS_METRES,
    density_clusters,
    totals_within,
)
from platewatch.operators.spelling import find_canonical_spellings
from tests.builders import make_df
from tests.compare import assert_same_rows, explain_plan, collect_rows


def test_normalizes_column_names_and_rejects_collisions(spark):
    raw_df = (
        spark.range(1)
        .select("id", "id", "id")
        .toDF(" INSPECTION  DATE ", ":@computed_x", "Zip.Code")
    )
    assert columns.normalize_names(raw_df).columns == [
        "inspection_date",
        "computed_x",
        "zipcode",
    ]
    with pytest.raises(DataError, match=r"\['A B', 'a_b', '#'\]"):
        columns.normalize_names(raw_df.toDF("A B", "a_b", "#"))


def test_validation_reports_all_missing_columns_and_rejects_empty_table(spark):
    with pytest.raises(DataError, match="score, grade"):
        columns.validate_table(spark.range(1), ["id", "score", "grade"], "Bronze")
    with pytest.raises(DataError, match="empty"):
        columns.validate_table(spark.range(0), ["id"], "Bronze")


def test_unions_batches_by_column_name(spark):
    batches = [
        make_df(spark, a=[1], b=[2]),
        make_df(spark, c=[3], a=[1]),
        make_df(spark, a=[1], b=[2]),
    ]
    assert_same_rows(
        records.union_batches(batches), [(1, 2, None), (1, None, 3), (1, 2, None)]
    )


def test_column_discovery_rejects_too_many_distinct_keys(spark):
    with pytest.raises(DataError, match="different keys"):
        records.discover_column_names(spark.range(records.MAX_COLUMNS + 1))


def test_deduplication_keeps_first_occurrence(spark):
    df = make_df(
        spark,
        file=[2, 1, 1, 3],
        line=[1, 9, 5, 1],
        a=["x"] * 4,
        b=[None, None, None, ""],
    )
    assert_same_rows(
        drop_copies(df, ["file", "line"]), [(1, 5, "x", None), (3, 1, "x", "")]
    )
    assert_same_rows(
        drop_copies(df, ["file", "line"], keep=["a"]), [(1, 5, "x"), (3, 1, "x")]
    )


def test_numeric_columns_compare_by_value(spark):
    df = make_df(
        spark,
        a=["7", "07", "7.0", "9007199254740993", "9007199254740992", None, None],
        b=["x"] * 7,
    )
    assert profiling.distinct_row_count(df) == 6
    assert profiling.distinct_row_count(df, numeric=["a"]) == 4


def test_salted_join_spreads_hot_key_across_partitions(strained):
    skewed_df = strained.range(3000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 0 WHEN id < 2990 THEN id END AS key"
    )
    lookup_df = strained.range(2500).selectExpr("id AS key", "-id AS value")
    joined_rows = collect_rows(
        salted_lookup_join(skewed_df, lookup_df, ["key"], ["id"]).withColumn(
            "task", spark_partition_id()
        )
    )
    keys = [0] * 2000 + list(range(2000, 2990)) + [None] * 10
    expected = [
        (row_id, key, -key if row_id < 2500 else None)
        for row_id, key in enumerate(keys)
    ]
    assert_same_rows([row[:3] for row in joined_rows], expected)
    assert max(Counter(row[3] for row in joined_rows).values()) < 1000


def test_broadcasts_only_small_tables(strained):
    df = strained.range(100)
    assert "BroadcastExchange" in explain_plan(
        strained.range(9).join(broadcast_if_small(df), "id")
    )
    assert "BroadcastExchange" not in explain_plan(
        strained.range(9).join(broadcast_if_small(df, max_bytes=999), "id")
    )


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return (key, time, value) rows. One hot key has about half the rows, with almost all values null."""
    rng = random.Random(1)
    keys = rng.choices(["a", "hot", "z", "b", None], weights=[1, 5, 1, 1, 2], k=600)
    has_value = [rng.random() < (0.01 if key == "hot" else 0.5) for key in keys]
    return [
        (key, time, time if has_value[time] else None) for time, key in enumerate(keys)
    ]


def test_running_aggregates_carry_across_partitions(strained, events):
    value_col = col("value")
    result_df = ordered.add_running_aggregates(
        strained.createDataFrame(events, "key string, time long, value long"),
        ["key"],
        ["time"],
        number=ordered.total(lit(1)),
        earlier=ordered.total(value_col, includes_current=False),
        latest=ordered.latest(value_col),
        previous=ordered.previous_non_null(value_col),
    )
    history, expected = defaultdict(list), []
    for key, time, value in events:
        prior_values = [None] + [prior for prior in history[key] if prior is not None]
        history[key].append(value)
        expected.append(
            (
                key,
                time,
                value,
                len(history[key]),
                sum(prior_values[1:]),
                prior_values[-1] if value is None else value,
                prior_values[-1],
            )
        )
    assert_same_rows(result_df, expected)
    row_partitions = collect_rows(
        result_df.select("key", "number", spark_partition_id())
    )
    assert (
        len({partition_id for key, _, partition_id in row_partitions if key == "hot"})
        > 1
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("allow_equal", [False, True])
def test_as_of_join(strained, events, forward, allow_equal):
    events_df = strained.createDataFrame(
        events, "key string, time long, value long"
    ).dropna(subset="key")
    time_col = col("time")
    joined_df = ordered.as_of_join(
        events_df.drop("value"),
        events_df.dropna(),
        ["key"],
        time_col,
        time_col,
        "match",
        forward,
        allow_equal,
    )
    expected = []
    for key, left_time, _ in events:
        right_times = [
            time
            for right_key, time, value in events
            if right_key == key and value is not None
        ]
        candidates = [
            time
            for time in right_times
            if (allow_equal if time == left_time else (time > left_time) == forward)
        ]
        expected.append(
            (key, left_time, (min if forward else max)(candidates, default=None))
        )
    assert_same_rows(
        joined_df.select("key", "time", "match.time"),
        [row for row in expected if row[0]],
    )


def test_global_row_numbers_are_consecutive_across_partitions(strained):
    numbered_df = ordered.add_global_row_number(
        strained.range(1000).repartition(7), [desc("id")], "number"
    )
    assert_same_rows(numbered_df, [(1000 - value, value) for value in range(1000)])
    assert ordered.add_global_row_number(strained.range(0), ["id"], "number").isEmpty()


def test_order_by_list_skips_missing_values(spark):
    ordered_df = ranking.order_by_list(
        make_df(spark, name=["a", "x", "c"]), "name", ["c", "b", "a"]
    )
    assert collect_rows(ordered_df) == [(1, "c"), (2, "a")]


def test_rolling_mean_uses_row_based_window(spark):
    series_df = make_df(spark, month=[1, 2, 3, *range(5, 15)], value=list(range(1, 14)))
    means = [
        row[0]
        for row in collect_rows(
            series_df.select(
                ranking.rolling_mean("value", "month", rows=12, min_rows=6)
            )
        )
    ]
    assert means == [None] * 5 + [3.5, 4, 4.5, 5, 5.5, 6, 6.5, 7.5]


def test_connected_components_on_long_chain_and_star_graphs(strained):
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(400)] + [
        ("hub", f"hub{n}") for n in range(300)
    ]
    edges += [("loop", "loop"), ("pair1", "pair2"), ("pair2", "pair1")]
    random.Random(2).shuffle(edges)
    components = defaultdict(list)
    for node, component in collect_rows(
        connected_components(strained.createDataFrame(edges), edges_per_block=50)
    ):
        components[component].append(node[:3])
    prefix_counts = sorted(
        item for members in components.values() for item in Counter(members).items()
    )
    assert len(components) == 4 and prefix_counts == [
        ("cha", 401),
        ("hub", 301),
        ("loo", 1),
        ("pai", 2),
    ]


def _haversine_metres(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * math.asin(math.sqrt(haversine))


@pytest.fixture(scope="module")
def sites() -> list[tuple[float, float]]:
    """Return coordinates covering a dense district, a centimetre-scale cluster, the date line and the North Pole."""
    rng = random.Random(3)
    district = [
        (40.7 + rng.gauss(0, 0.001), -74 + rng.gauss(0, 0.001)) for _ in range(500)
    ]
    tight_cluster = [
        (40.7009 + rng.gauss(0, 1e-7), -74 + rng.gauss(0, 1e-7)) for _ in range(80)
    ]
    date_line = [
        (rng.gauss(0, 0.002), (rng.gauss(0, 0.002)) % 360 - 180) for _ in range(60)
    ]
    pole = [(90 - rng.random() * 0.003, rng.uniform(-180, 180)) for _ in range(40)]
    return district + tight_cluster + date_line + pole + [(90.0, 0.0), (90.0, 77.0)]


def test_totals_within_radius_are_exact_in_dense_regions(spark, sites):
    sites_df = make_df(
        spark,
        latitude=[s[0] for s in sites],
        longitude=[s[1] for s in sites],
        weight=range(len(sites)),
    )
    expected = [
        (
            *a,
            sum(
                weight
                for weight, b in enumerate(sites)
                if _haversine_metres(a, b) <= 100
            ),
        )
        for a in sites
    ]
    assert_same_rows(
        totals_within(sites_df, sites_df, 100, ["weight"], sites_per_cell=8), expected
    )


def test_density_clusters_match_brute_force_dbscan(spark, sites):
    points = dict(enumerate(sites + sites[-50:-45] * 2))
    neighbours = {
        key: {
            other
            for other in points
            if _haversine_metres(points[key], points[other]) <= 40
        }
        for key in points
    }
    core_labels = {key: key for key in points if len(neighbours[key]) >= 4}
    while (
        new_labels := {
            key: min(
                core_labels[other] for other in neighbours[key] & core_labels.keys()
            )
            for key in core_labels
        }
    ) != core_labels:
        core_labels = new_labels
    labels = {
        key: min(
            (core_labels[other] for other in neighbours[key] & core_labels.keys()),
            default=None,
        )
        for key in points
    }
    sizes = Counter(labels.values())
    expected = [
        (
            (key, "noise", None, None)
            if label is None
            else (key, "core" if key in core_labels else "border", label, sizes[label])
        )
        for key, label in labels.items()
    ]
    assert {row[1] for row in expected} == {"core", "border", "noise"}
    points_df = spark.createDataFrame(
        [(key, *site) for key, site in points.items()], ["key", "latitude", "longitude"]
    )
    assert_same_rows(density_clusters(points_df, "key", 40, 4), expected)


def test_clustering_skips_most_radius_queries_in_dense_regions(spark, monkeypatch):
    def totals_within_spy(centres, *args, **kwargs):
        centre_counts.append(centres.count())
        return totals_within(centres, *args, **kwargs)

    centre_counts = []
    monkeypatch.setattr(spatial, "totals_within", totals_within_spy)
    square_km_exprs = [
        "40.7 + rand(1) * 0.009 AS latitude",
        "-74 + rand(2) * 0.012 AS longitude",
    ]
    clusters_df = density_clusters(
        spark.range(20_000).selectExpr("id", *square_km_exprs), "id", 200, 4
    )
    assert collect_rows(clusters_df.drop("id").distinct()) == [("core", 0, 20_000)]
    assert sum(centre_counts) < 400


def test_merges_clusters_linked_by_one_pair_of_non_representative_points(spark):
    # Three groups of points along a meridian, separated by gaps of 199 and 201 metres.
    offsets_metres = [*range(0, 50), *range(297, 247, -1), *range(498, 548)]
    rows = [
        (key, math.degrees(offset / EARTH_RADIUS_METRES), 10.0)
        for key, offset in enumerate(offsets_metres)
    ]
    clusters_df = density_clusters(
        spark.createDataFrame(rows, ["key", "latitude", "longitude"]), "key", 200, 4
    )
    assert_same_rows(
        clusters_df.drop("key").distinct(), [("core", 0, 100), ("core", 100, 50)]
    )


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(1, 5))) for _ in range(180)]
    baskets += [list("abcdefghijklm")] * 20
    counts = Counter(
        s
        for basket in baskets
        for size in (1, 2, 3)
        for s in itertools.combinations(basket, size)
    )
    expected = [
        (
            list(items),
            count,
            count / 200,
            count / 200 / math.prod(counts[item,] / 200 for item in items),
        )
        for items, count in counts.items()
        if count >= 20
    ]
    assert_same_rows(
        find_frequent_itemsets(
            make_df(spark, items=baskets), "items", Fraction(1, 10), 3
        ),
        expected,
    )


def test_canonical_spelling_is_most_frequent_within_one_edit(spark):
    rng = random.Random(5)
    texts = sorted(
        {"".join(rng.choices("aAb😀", k=rng.randint(1, 5))) for _ in range(150)}
    )
    counts = {text: rng.randint(1, 9) for text in texts}

    def within_one_edit(a: str, b: str) -> bool:
        while a and b and a[0] == b[0]:
            a, b = a[1:], b[1:]
        return a[1:] in (b, b[1:]) or a == b[1:]

    expected = []
    for text, count in counts.items():
        canonical = min(
            (-n, other)
            for other, n in counts.items()
            if within_one_edit(text.lower(), other.lower())
        )[1]
        expected.append(
            (text, count, canonical, int(canonical.lower() != text.lower()))
        )
    assert_same_rows(
        find_canonical_spellings(
            make_df(spark, text=texts, n=list(counts.values())), "text", "n"
        ),
        expected,
    )
