"""Revenue analytics by period, location and category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, year

from starloom.functions.dates import month_number, month_start
from starloom.functions.numbers import from_cents, line_cents, line_total
from starloom.operators.cube import cube_with_distinct
from starloom.plans.lines import (
    join_accounts,
    filter_priced_lines,
    join_product_category,
    join_orders,
)


def revenue_cube(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of line count, distinct orders and revenue by year, customer state and category.

    ``rolled_up`` is a grouping bitmask (4 = all years, 2 = all states, 1 = all categories) that
    distinguishes subtotals from null dimension values.
    """
    dims = ["year", "customer_state", "product_category_name"]
    lines = join_orders(
        join_product_category(filter_priced_lines(order_items), products),
        join_accounts(orders, customers),
    )
    measures = {"line_count": lit(1), "revenue": line_total()}
    cube = cube_with_distinct(
        lines.withColumn("year", year("purchase_date")),
        dims,
        measures,
        "order_id",
        "order_count",
    )
    return cube.select("rolled_up", *dims, "line_count", "order_count", "revenue")


def monthly_trend(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and period-over-period ratios for each category.

    ``month_ratio`` and ``year_ratio`` compare against exactly one and twelve calendar months earlier,
    and are null if that month had no revenue.
    """
    monthly = (
        join_orders(
            join_product_category(filter_priced_lines(order_items), products), orders
        )
        .groupBy(
            "product_category_name", month_start("purchase_date").alias("month_start")
        )
        .agg(F.sum(line_cents()).alias("cents"))
        .withColumns(
            {"revenue": from_cents("cents"), "month_no": month_number("month_start")}
        )
    )
    category_window = Window.partitionBy("product_category_name").orderBy("month_no")
    ytd_window = Window.partitionBy(
        "product_category_name", year("month_start")
    ).orderBy("month_no")

    def compute_ratio(lag_months: int) -> Column:
        return try_divide(
            "revenue",
            F.max("revenue").over(
                category_window.rangeBetween(-lag_months, -lag_months)
            ),
        )

    return monthly.select(
        "product_category_name",
        "month_start",
        "revenue",
        from_cents(F.sum("cents").over(ytd_window)).alias("year_to_date"),
        compute_ratio(1).alias("month_ratio"),
        compute_ratio(12).alias("year_ratio"),
    )
