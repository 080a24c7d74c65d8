"""Infer each zip prefix's city and state from geolocation samples, and find conflicting addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, trim, upper, when

from starloom.functions.text import normalize_name
from starloom.operators.joins import skew_join
from starloom.storage.workspace import materialize


def standardize_city_names(geolocation: DataFrame) -> DataFrame:
    """Return the most frequent city per zip prefix after normalizing case, accents and whitespace.

    The city appears in ``agreeing_count`` samples with ``spelling_count`` spellings. Ties are broken alphabetically.
    """
    spelling_counts = (
        geolocation.selectExpr(
            "geolocation_zip_code_prefix AS zip_prefix", "geolocation_city AS spelling"
        )
        .where("zip_prefix IS NOT NULL AND spelling IS NOT NULL")
        .groupBy("zip_prefix", "spelling")
        .count()
    )
    # Drop empty names via their count: a filter on the name would be pushed down and normalize it twice.
    city_counts = (
        spelling_counts.withColumn("city", normalize_name("spelling"))
        .groupBy("zip_prefix", "city")
        .agg(
            expr("sum(if(city <> '', count, 0)) AS agreeing_count"),
            count("*").alias("spelling_count"),
        )
        .where("agreeing_count > 0")
    )
    return (
        city_counts.groupBy("zip_prefix")
        .agg(
            F.sum("agreeing_count").alias("sample_count"),
            expr(
                "min_by(struct(city, agreeing_count, spelling_count), struct(-agreeing_count, city)) AS best"
            ),
        )
        .select(
            "zip_prefix",
            "best.city",
            "sample_count",
            "best.agreeing_count",
            "best.spelling_count",
        )
    )


def find_state_conflicts(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Return customer rows whose state differs from ``expected_state``, the most frequent in their zip's samples.

    These conflicts split or misattribute revenue in reports by state. ``problem`` is ``missing``,
    ``spelling`` (only case or padding differs) or ``other_state``. Ties between states are broken alphabetically.
    """
    expected_states = (
        geolocation.selectExpr(
            "geolocation_zip_code_prefix AS zip_prefix",
            "upper(trim(geolocation_state)) AS state",
        )
        .where("state <> ''")
        .groupBy("zip_prefix", "state")
        .count()
        .groupBy("zip_prefix")
        .agg(expr("min_by(state, struct(-count, state)) AS expected_state"))
    )
    normalized_state = upper(trim(coalesce("customer_state", lit(""))))
    problem = (
        when(normalized_state == "", "missing")
        .when(normalized_state == col("expected_state"), "spelling")
        .otherwise("other_state")
    )
    return (
        skew_join(
            customers,
            materialize(expected_states, "zip-states"),
            {"customer_zip_code_prefix": "zip_prefix"},
        )
        .where("NOT (customer_state <=> expected_state)")
        .select(
            "customer_id",
            "customer_zip_code_prefix",
            "customer_state",
            "expected_state",
            problem.alias("problem"),
        )
    )
