"""Test column expressions against plain Python reference results."""

import csv
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampNTZType

from starloom.functions.csv import header_names, parse_field, split_fields, unquote
from starloom.functions.dates import hours_between
from starloom.functions.geo import EARTH_RADIUS_KM, distance_km, to_point
from starloom.functions.keys import tuple_hash
from starloom.functions.numbers import cents, finite_or_null, line_cents, log_scale
from starloom.functions.text import normalize_name, normalize_label
from tests.made_up import INF, NAN, at, csv_text

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression).collect()]


def parse_fields(line):
    return expr(f"transform({split_fields(line)}, field -> {unquote('field')})")


def test_normalize_label(spark):
    labels = {
        "bed_bath_table": "Bed Bath Table",
        "HOME_comfort_2": "Home Comfort 2",
        "área_útil": "Área Útil",
        "3d_printer": "3D Printer",
        "blu-ray_dvds": "Blu-Ray Dvds",
        "men's_wear": "Men'S Wear",
        "n/a": "N/A",
        "_": " ",
        "": "N/A",
        None: "N/A",
    }
    assert evaluate(spark, normalize_label("value"), labels) == list(labels.values())


@few_examples
@given(
    st.lists(st.text("aZéÉçßǆжЖλΛ中3_-' /\t\u0301\U0001f600", min_size=1), min_size=40)
)
def test_normalize_label_matches_python_title_case(spark, names):
    assert evaluate(spark, normalize_label("value"), names) == [
        name.replace("_", " ").title() for name in names
    ]


def test_normalize_name(spark):
    variants = ["São Tomé", "São Tomé", " SAO \t\r\n TOME ", "Øl", " ", None]
    assert evaluate(spark, normalize_name("value"), variants) == ["sao tome"] * 3 + [
        "øl",
        "",
        None,
    ]


@few_examples
@given(
    st.lists(st.lists(st.text('a," \\é'), min_size=2), min_size=40),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    lines = [csv_text(record, [], quoting=quoting).rstrip("\r\n") for record in records]
    assert evaluate(spark, parse_fields("value"), lines) == records


def test_very_long_quoted_field(spark):
    field = 'a,"' * 100_000
    line = csv_text([field, "end"], []).rstrip()
    assert evaluate(spark, parse_fields("value"), [line]) == [[field, "end"]]


def test_preserves_quotes_inside_unquoted_field(spark):
    assert evaluate(spark, parse_fields("value"), ['a""b,"c""d",e"']) == [
        ['a""b', 'c"d', 'e"']
    ]


def test_header_names(spark):
    lines = ['\ufeff"a",b', "a,,b", "", "\ufeff"]
    assert evaluate(spark, expr(header_names("value")), lines) == [
        ["a", "b"],
        ["a", "", "b"],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "kind, good, bad",
    [
        (
            IntegerType(),
            {"01037": 1037, "+7": 7, "-2147483648": -(2**31)},
            ["", " 7", "1.0", "2147483648", "12-000"],
        ),
        (
            DoubleType(),
            {"1.50": 1.5, "-3": -3.0, "1e-05": 1e-5},
            ["12,50", "$ 1.5", "1.5f", "Infinity", "nan", "0x1p3"],
        ),
        (
            TimestampNTZType(),
            {
                "2018-1-2 3:4:5": at("2018-01-02 03:04:05"),
                "2018-11-04": at("2018-11-04"),
            },
            [
                "2018-02-30",
                "31/01/2018",
                "2018",
                "2018-01-02 03:04",
                "2018-01-02 24:00:00",
            ],
        ),
        (StringType(), {" a ": " a "}, [""]),
    ],
)
def test_parse_field(spark, kind, good, bad):
    assert evaluate(spark, expr(parse_field("value", kind)), [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_different_tuples_hash_differently(spark):
    tuples = [
        ("a", None),
        (None, "a"),
        ("a", "~"),
        ("a|1:b", ""),
        ("a", "b"),
        ("", ""),
        (None, None),
        ("", None),
    ]
    hashes = spark.createDataFrame(tuples, "a string, b string").select(
        tuple_hash(["a", "b"])
    )
    assert hashes.distinct().count() == len(tuples)


def test_tuple_hash_is_reproducible_outside_spark(spark):
    expected = xxhash.xxh64_intdigest(
        "é".encode(), xxhash.xxh64_intdigest(bytes(4), 42)
    )
    assert evaluate(spark, tuple_hash(["value"]), ["é"])[0] % 2**64 == expected


def test_numeric_expressions(spark):
    values = [1.0, -2.0, NAN, INF, -INF, None]
    assert evaluate(spark, finite_or_null("value"), values, "double") == [
        1.0,
        -2.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, log_scale("value"), [1.0, -2.0, None], "double") == [
        math.log(2),
        0.0,
        None,
    ]
    assert evaluate(spark, line_cents("value", "value"), [1.005, -0.125], "double") == [
        202,
        -26,
    ]


@few_examples
@given(
    st.lists(
        st.integers(-(10**14), 10**14)
        | st.integers(-9999, 9999).map(lambda n: n * 10 + 5),
        min_size=200,
    )
)
def test_cents_matches_decimal_half_up_rounding(spark, thousandths):
    expected = [
        int((Decimal(number) / 10).quantize(1, ROUND_HALF_UP)) for number in thousandths
    ]
    assert (
        evaluate(
            spark, cents("value"), [number / 1000 for number in thousandths], "double"
        )
        == expected
    )


def test_hours_between_uses_wall_clock_time_across_dst(spark):
    df = spark.createDataFrame(
        [(at("2018-11-03 23:00"), at("2018-11-04 01:30"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert tuple(
        df.select(hours_between("a", "b"), hours_between("b", "a")).first()
    ) == (2.5, -2.5)


def test_distance_km(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 0.0, -90.0, 0.0),
        (-23.5, -46.6, -23.5, -46.6),
        (None, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    points = df.select(
        to_point("a", "b").alias("here"), to_point("c", "d").alias("there")
    )
    half_circumference = math.pi * EARTH_RADIUS_KM
    distances = [
        row[0] for row in points.select(distance_km("here", "there")).collect()
    ]
    assert distances == [
        pytest.approx(half_circumference / 180),
        pytest.approx(half_circumference),
        0.0,
        None,
    ]
