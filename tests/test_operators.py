"""Test the generic operators against brute-force results, using random skewed data across many tasks."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    grouping_id,
    last,
    lead,
    lit,
    upper,
    zeroifnull,
)

from starloom.functions.geo import EARTH_RADIUS_KM, to_point
from starloom.operators import distributions
from starloom.operators.baskets import find_frequent_itemsets, find_cooccurring_pairs
from starloom.operators.centroids import geometric_medians
from starloom.operators.clustering import fit_kmeans
from starloom.operators.cube import cube_with_distinct
from starloom.operators.dimensions import (
    DimensionSpec,
    attach_key,
    build_dimension,
    new_members,
    with_surrogate_key,
)
from starloom.operators.graph import connected_components
from starloom.operators.joins import flag_match, lookup, skew_join
from starloom.operators.ordered import (
    first_after,
    group_sum,
    last_before,
    sliced_window,
    sum_before,
)
from starloom.operators.rows import latest_per_key, least_per_key, split_incomplete
from starloom.operators.spatial import nearest_distance, join_within_distance
from starloom.operators.temporal import as_of_join
from starloom.queries.analytics import robust_zip_centroids
from tests.comparison import assert_rows_equal
from tests.made_up import INF, NAN, read_export_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_native_join(spark, how, nulls_match):
    left = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (-1, "e")], "k int, l string"
    )
    right = spark.createDataFrame(
        [(1, "x"), (1, "y"), (None, "z"), (2**40, "w"), (-1, "v")], "j bigint, r string"
    )
    expected = left.join(right, expr("k <=> j" if nulls_match else "k = j"), how).drop(
        "j"
    )
    assert_rows_equal(skew_join(left, right, {"k": "j"}, how, nulls_match), expected)


def test_skew_join_matches_signed_zero_and_nan_keys(spark):
    left = spark.createDataFrame([(0.0,), (NAN,)], "k double")
    assert skew_join(left, left.select((-col("k")).alias("k")), "k").count() == 2


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_duplicate_keys_fan_out_in_lookup_but_not_flag_match(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c")], "k int, v string"
    )
    assert_rows_equal(
        lookup(df, lookup_df, "k", ["v"]), [(1, "a"), (1, "b"), (2, None), (None, None)]
    )
    assert_rows_equal(
        flag_match(df, lookup_df, "k", "found"), [(1, True), (2, False), (None, False)]
    )


def test_split_incomplete(spark):
    df = spark.createDataFrame(
        [("a", INF), ("b", NAN), (None, None)], "k string, v double"
    )
    complete_df, rejected_df = split_incomplete(df)
    assert_rows_equal(complete_df, [("a", INF)])
    assert_rows_equal(rejected_df, [("b", NAN, "v"), (None, None, "k,v")])


def test_deduplicates_to_latest_or_least_per_key(spark):
    data = [("a", None, 1), ("a", 1, None), ("a", 1, 3), ("a", 2, None)]
    df = spark.createDataFrame(data, "k string, x int, y int")
    assert_rows_equal(latest_per_key(df, ["k"], ["x", "y"]), [("a", 2, None)])
    assert_rows_equal(least_per_key(df, ["k"], ["x", "y"]), [("a", 1, 3)])


def test_surrogate_keys_are_stable_across_repartitioning_and_new_members(spark):
    expected = with_surrogate_key(spark.range(100), "key")
    assert_rows_equal(
        with_surrogate_key(spark.range(500).repartition(7), "key").where("id < 100"),
        expected,
    )


def test_surrogate_keys_are_unique_when_hashes_collide(spark):
    stored = with_surrogate_key(spark.range(200), "key", hash_bits=4)
    added = new_members(
        stored,
        spark.range(100, 400),
        DimensionSpec("dim", "ids", {"id": "id"}, "key"),
        hash_bits=4,
    )
    assert added.count() == 200
    assert stored.union(added).where("key >= 0").select("key").distinct().count() == 400


def test_dimension_supports_expression_columns(spark):
    df = spark.createDataFrame(
        [("a", 5), ("A", 7), ("b", 50), (None, None)], "name string, size int"
    )
    spec = DimensionSpec(
        "dim_kind",
        "things",
        {"name": upper("name"), "is_large": "size > 10"},
        "kind_key",
    )
    dimension = build_dimension(df, spec)
    actual = (
        attach_key(df, dimension, spec)
        .select("size", "kind_key")
        .join(dimension, "kind_key")
    )
    assert_rows_equal(
        actual.drop("kind_key"),
        [(5, "A", False), (7, "A", False), (50, "B", True), (None, None, None)],
    )


@pytest.mark.parametrize("group", [["g"], []])
def test_sliced_window_matches_native_window(spark, chance, group):
    groups = ["hot"] * 6 + ["warm", None, "a", "z"]
    data = [
        (
            chance.choice(groups),
            n,
            chance.randrange(9),
            n if chance.random() < 0.02 else None,
        )
        for n in range(600)
    ]
    df = spark.createDataFrame(
        [*data, ("lone", 600, 1, 1), ("hot", None, 1, -1)],
        "g string, t int, v int, rare int",
    )
    window = Window.partitionBy(*group).orderBy("t")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        zeroifnull(F.sum("v").over(preceding_window)),
        F.sum("v").over(Window.partitionBy(*group)),
        last("rare", True).over(preceding_window),
        lead("t").over(window),
    )
    functions = {
        "a": sum_before("v"),
        "b": group_sum("v"),
        "c": last_before("rare"),
        "d": first_after("t"),
    }
    actual = sliced_window(df, group, ["t"], **functions)
    assert_rows_equal(actual, expected)


def test_quantiles_are_exact(spark, chance):
    samples = {
        size: [1e6 + chance.randrange(300) / 8 for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 900)
    }
    df = spark.createDataFrame(
        [(g, v) for g, values in samples.items() for v in [*values, None]],
        "g int, v double",
    )
    ranked_df = distributions.rank_values(
        distributions.value_counts(df, ["g"], "v"), ["g"]
    )
    quantiles = [0, 0.25, 0.5, 0.75, 1]
    actual = ranked_df.groupBy("g").agg(
        *map(distributions.continuous_quantile, quantiles),
        *map(distributions.discrete_quantile, quantiles),
        distributions.sample_stddev(),
    )
    expected = [
        (
            size,
            *np.quantile(values, quantiles),
            *np.quantile(values, quantiles, method="inverted_cdf"),
            np.std(values, ddof=1) if size > 1 else None,
        )
        for size, values in samples.items()
    ]
    assert_rows_equal(actual, expected)


def test_as_of_join(spark, chance):
    timeline = [("hot", t, t * 10) for t in chance.sample(range(10, 400), 12)] + [
        ("cold", 5, 1)
    ]
    probes = [
        (chance.choice(["hot"] * 5 + ["cold", "other", None]), chance.randrange(420))
        for _ in range(700)
    ]
    probes += [("hot", None), *((key, time) for key, time, _ in timeline)]
    actual = as_of_join(
        spark.createDataFrame(probes, "k string, asked int"),
        spark.createDataFrame(timeline, "k string, since int, state int"),
        *("k", "asked", "since"),
    )

    def get_expected_state(key, as_of):
        return max(
            (
                s
                for k, since, s in timeline
                if k == key and as_of is not None and since <= as_of
            ),
            default=None,
        )

    assert_rows_equal(
        actual, [(*probe, get_expected_state(*probe)) for probe in probes]
    )


@pytest.mark.parametrize("axes", ["a", "ab", "abcd"])
def test_cube_with_distinct(spark, chance, axes):
    data = [
        (
            *(chance.choice([None, 1, 2]) for _ in range(4)),
            chance.choice([None, *range(30)]),
        )
        for _ in range(300)
    ]
    df = spark.createDataFrame(data, "a int, b int, c int, d int, id int")
    counts = F.count("*").alias("n"), count_distinct("id").alias("ids")
    expected = (
        df.cube(*axes)
        .agg(grouping_id().alias("bits"), *counts)
        .select("bits", *axes, "n", "ids")
    )
    assert_rows_equal(
        cube_with_distinct(df, list(axes), {"n": lit(1)}, "id", "ids"), expected
    )


def test_connected_components_of_chains_hubs_and_cycles(spark, chance):
    chain = range(2000)
    hub = range(3000, 3800)
    cycle = range(4000, 4010)
    edges = (
        [(n, n + 1) for n in chain[:-1]]
        + [(3400, n) for n in hub]
        + [(n, 4000 + (n + 1) % 10) for n in cycle]
    )
    edges += [(5000, 5001), (5001, 5000), (6000, 6000), (None, 1), *edges[:50]]
    chance.shuffle(edges)
    components = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "x bigint, y bigint"), "x", "y"
    ).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == [
        list(chain),
        list(hub),
        list(cycle),
        [5000, 5001],
    ]


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_find_cooccurring_pairs(spark, chance, block_size):
    sizes = [80, 40, 12, 12, 12, *(chance.randint(1, 6) for _ in range(60))]
    baskets = [chance.sample(range(90), size) for size in sizes]
    rows = [
        (index, item)
        for index, items in enumerate(baskets)
        for item in [*items, items[0], None]
    ] + [(None, 1)]
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert_rows_equal(
        find_cooccurring_pairs(
            spark.createDataFrame(rows, "b int, i int"), "b", "i", block_size
        ),
        [
            (a, b, n, item_counts[a], item_counts[b], len(baskets))
            for (a, b), n in pair_counts.items()
            if n >= 2
        ],
    )


def test_cooccurring_pairs_avoid_self_join_of_large_basket(spark):
    large_basket = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets = spark.range(200_000).selectExpr("id DIV 2", "id")
    assert (
        find_cooccurring_pairs(
            large_basket.union(small_baskets), "basket", "item"
        ).count()
        == 100_000
    )


def test_find_frequent_itemsets(spark, chance):
    baskets = [
        sorted(chance.sample("abcdefg", chance.randint(1, 5))) for _ in range(100)
    ]
    df = spark.createDataFrame(
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "b int, i string",
    )
    counts = Counter(
        itemset
        for items in baskets
        for size in range(1, 6)
        for itemset in combinations(items, size)
    )
    expected = [
        (list(items), count, count / 100)
        for items, count in counts.items()
        if count >= 10
    ]
    assert_rows_equal(find_frequent_itemsets(df, "b", "i", one_in=10), expected)


def haversine(a, b):
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    hav = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_a - lng_b) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(hav))


def test_spatial_joins_handle_pole_antimeridian_and_distant_points(spark, chance):
    def sample_near(lat, lng, count):
        return [
            (lat + chance.uniform(-1, 1), lng + chance.uniform(-1, 1))
            for _ in range(count)
        ]

    def create_points_df(points, name):
        rows = [(index, *point) for index, point in enumerate(points)]
        df = spark.createDataFrame(rows, f"{name}_no int, lat double, lng double")
        return df.select(f"{name}_no", to_point("lat", "lng").alias(name))

    sites = (
        sample_near(-23, -46, 150) + sample_near(89, 0, 10) + sample_near(0, 180, 20)
    )
    places = (
        sample_near(-23, -46, 60)
        + sample_near(89, 170, 10)
        + sample_near(0, -180, 20)
        + sites[:3]
    )
    places += [(chance.uniform(-90, 90), chance.uniform(-180, 180)) for _ in range(100)]
    dfs = create_points_df(places, "place"), create_points_df(sites, "site")
    nearby = [
        (p, s)
        for p, place in enumerate(places)
        for s, site in enumerate(sites)
        if haversine(place, site) <= 50
    ]
    min_distances = [
        (p, min(haversine(place, site) for site in sites))
        for p, place in enumerate(places)
    ]
    assert_rows_equal(
        join_within_distance(*dfs, 50).select("place_no", "site_no"), nearby
    )
    assert_rows_equal(nearest_distance(*dfs, "place_no"), min_distances)


def grid_search_min_cost(points):
    """Estimate the minimum total distance to the points by iteratively refining a grid around the best candidate."""
    centre = points.mean()
    radius = abs(points - points.mean()).max()
    offsets = np.linspace(-1, 1, 15)
    for _ in range(50):
        grid = (centre + radius * (offsets[:, None] + 1j * offsets)).ravel()
        centre = grid[abs(points[:, None] - grid).sum(axis=0).argmin()]
        radius = radius / 2
    return abs(points - centre).sum()


def test_geometric_medians(spark, chance, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    cluster = [
        complex(chance.gauss(-46, 0.01), chance.gauss(-23, 0.01)) for _ in range(1500)
    ]
    groups = [
        [3 + 4j],
        [1.1 + 2.2j] * 7,
        [0j, 1j],
        [0j, 0j, 9j],
        [0j, 1 + 0j, 2 + 0j],
        [5j] * 51 + [80 + 5j] * 49,
    ]
    groups += [
        cluster,
        cluster + [0j] * 600,
        cluster[:9] + [0j, -23 - 46j],
        [0j, 0j, 0j, 1 + 1j, 1 - 1j, -7 + 0j],
    ]
    rows = [(key, p.imag, p.real) for key, points in enumerate(groups) for p in points]
    rows += [(None, 1.0, 1.0), (0, NAN, 1.0), (0, 1.0, INF), (99, None, 1.0)]
    actual = geometric_medians(
        spark.createDataFrame(rows, "k int, lat double, lng double"), "k", "lat", "lng"
    ).collect()
    assert_rows_equal([row[:2] for row in actual], enumerate(map(len, groups)))
    for key, _, lat, lng in actual:
        points = np.array(groups[key])
        assert (
            abs(points - complex(lng, lat)).sum()
            <= 1.01 * grid_search_min_cost(points) + 1e-6
        )


def test_kmeans_finds_imbalanced_clusters(spark, chance):
    blobs = {(-1.0, -1.0): 3000, (1.0, 1.0): 300, (3.0, -2.0): 30, (30.0, 30.0): 2}
    points = [
        (blob, chance.gauss(x, 0.1), chance.gauss(y, 0.1))
        for blob, ((x, y), size) in enumerate(blobs.items())
        for _ in range(size)
    ]
    df = spark.createDataFrame(points, "blob int, x double, y double")
    assignments = (
        df.select("blob", fit_kmeans(df, [col("x"), col("y")], 4)).distinct().collect()
    )
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]


def test_kmeans_handles_fewer_points_than_clusters(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (1.0,)], "x double")
    assert_rows_equal(
        df.groupBy(fit_kmeans(df, [col("x")], 5)).count().select("count"), [(1,), (2,)]
    )


def test_robust_zip_centroids_match_grid_search(spark, any_dir):
    samples = defaultdict(list)
    for zip_prefix, lat, lng, *_ in read_export_rows(any_dir, "geolocation"):
        if None not in (zip_prefix, lat, lng) and math.isfinite(lat + lng):
            samples[zip_prefix].append(complex(lng, lat))
    actual = robust_zip_centroids(spark, any_dir).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(prefix, len(points)) for prefix, points in samples.items()],
    )
    for zip_prefix, _, lat, lng in actual:
        points = np.array(samples[zip_prefix])
        assert (
            abs(points - complex(lng, lat)).sum()
            <= 1.01 * grid_search_min_cost(points) + 1e-6
        )
