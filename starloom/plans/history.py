"""Account history from the customer change log: SCD type 2 versions and the address as of each purchase."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from starloom.operators.joins import skew_join, with_match, without_match
from starloom.operators.rows import latest_per_key, least_per_key
from starloom.operators.temporal import as_of_join, build_validity_periods
from starloom.sources.schemas import CHANGE_ORDER

ACCOUNT_ATTRIBUTES = (
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)

_ATTRIBUTES_STRUCT_SQL = f"struct({', '.join(ACCOUNT_ATTRIBUTES)})"


def _get_initial_states(customers: DataFrame) -> DataFrame:
    """Return each account's ``state`` in the initial snapshot. Duplicates resolve to the row that sorts first."""
    deduplicated = least_per_key(
        customers.where("customer_id IS NOT NULL"), ["customer_id"], ACCOUNT_ATTRIBUTES
    )
    return deduplicated.selectExpr(
        "customer_id",
        f"struct(true AS present, {_ATTRIBUTES_STRUCT_SQL} AS attributes) AS state",
    )


def _get_changed_states(customer_changes: DataFrame) -> DataFrame:
    """Return each account's ``state`` effective from each ``changed_at``. The highest ``change_id`` breaks ties."""
    states = customer_changes.selectExpr(
        "customer_id",
        *CHANGE_ORDER,
        f"struct(NOT is_deleted AS present, if(is_deleted, NULL, {_ATTRIBUTES_STRUCT_SQL}) AS attributes) AS state",
    )
    return latest_per_key(states, ["customer_id", "changed_at"], ["change_id"]).drop(
        "change_id"
    )


def build_account_history(
    customers: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Build an SCD type 2 dimension: one row per continuous period in which an account exists unchanged.

    ``valid_from`` is null for the initial snapshot. ``valid_to`` is exclusive, and null for the current version.
    """
    initial_states = _get_initial_states(
        with_match(customers, customer_changes, "customer_id")
    )
    timeline = _get_changed_states(customer_changes).unionByName(
        initial_states, allowMissingColumns=True
    )
    # Most accounts never change, so handle them separately to keep them out of the sort.
    unchanged = _get_initial_states(
        without_match(customers, customer_changes, "customer_id")
    )
    versions = build_validity_periods(
        timeline, "customer_id", "changed_at", "state.present"
    )
    return versions.unionByName(
        unchanged.withColumn("version_no", lit(1)), allowMissingColumns=True
    ).selectExpr(
        "customer_id",
        "version_no",
        "state.attributes.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def join_address_as_of_purchase(
    orders: DataFrame, customers: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Join each order to its account's ``customer_unique_id`` and address as of the purchase time.

    ``address_source`` is ``change`` or ``export``, or ``deleted`` or ``unknown`` when there is no address.
    """
    columns = ["order_id", "customer_id", "order_purchase_timestamp"]
    orders_with_state = as_of_join(
        orders.select(*columns),
        _get_changed_states(customer_changes),
        "customer_id",
        columns[-1],
        "changed_at",
    )
    initial_states = _get_initial_states(customers).withColumnRenamed(
        "state", "exported"
    )
    source_sql = """CASE WHEN state.present THEN 'change' WHEN NOT state.present THEN 'deleted'
                     WHEN exported.present THEN 'export' ELSE 'unknown' END"""
    return (
        skew_join(orders_with_state, initial_states, "customer_id", "left")
        .withColumn("valid", coalesce("state", "exported"))
        .selectExpr(*columns, "valid.attributes.*", f"{source_sql} AS address_source")
    )
