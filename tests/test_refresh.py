"""Tests for the star schema and its full refresh, using a dataset small enough to verify by hand."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from starloom.cli import main
from starloom.config import SOURCE_FORMATS, QualityConfig, RefreshConfig, read_settings
from starloom.operators.dimensions import DimensionSpec
from starloom.operators.rows import row_counts
from starloom.plans.exports import build_wide_sales
from starloom.plans.facts import build_model
from starloom.plans.refresh import (
    UnfinishedModelError,
    read_model,
    refresh,
    refresh_from_sources,
    get_refresh_status,
)
from starloom.plans.rejects import find_rejected_lines
from starloom.plans.reports import query_model, top_categories
from starloom.plans.validation import validate_model
from starloom.plans.weighted import top_categories_from_sources
from starloom.quality.checks import FailedCheckError
from starloom.quality.profile_store import read_profile, list_saved_runs
from starloom.quality.rules import NotNull, References
from starloom.queries import refreshes
from starloom.queries.sql import load_statement
from starloom.sources.archives import extract_archive_blocks
from starloom.sources.catalog import MissingSourceError, load_sources
from starloom.sources.csv import split_into_blocks
from starloom.sources.deliveries import parse_sources_from_blocks
from starloom.sources.parquet import read_sources, read_table
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.storage import releases
from starloom.storage.files import list_names
from starloom.storage.workspace import get_checkpoint_dir, work_scope
from tests.comparison import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.made_up import (
    MINIATURE_SHOP,
    make_csv_files,
    write_exports,
    write_parquet,
    make_zip,
)

EXPECTED_BY_ADDRESS = [(2018, "Books", 150.0), (2018, "Bed Table", 110.0)]
EXPECTED_BY_PERSON = [(2018, "Bed Table", 220.0), (2018, "Books", 150.0)]
EXPECTED_ROW_COUNTS = {
    "dim_geolocation": 3,
    "dim_customer": 3,
    "dim_product": 4,
    "dim_seller": 2,
    "dim_date": 4,
    "fact_sales": 5,
}


def deliver(tmp_path, source_format, files=None):
    """Write the miniature shop's source files in the given format and return a refresh config for them."""
    files = files or make_csv_files(MINIATURE_SHOP)
    source_dir = tmp_path / "inbox"
    source_dir.mkdir(exist_ok=True)
    if source_format in ("csv", "csv_parts"):
        for name, text in files.items():
            (source_dir / name).write_text(text)
    elif source_format == "zip":
        (source_dir / "all.zip").write_bytes(make_zip(files))
    elif source_format == "csv_table":
        rows = [(name, name.split(".")[0], text) for name, text in files.items()]
        write_parquet(source_dir / "a.parquet", "csv_files", rows)
    elif source_format == "zip_table":
        write_parquet(
            source_dir / "a.parquet",
            "archives",
            [("all.zip", make_zip(files)), ("all.zip.tmp", b"cut off")],
        )
    else:
        write_exports(source_dir, MINIATURE_SHOP)
    return RefreshConfig(str(source_dir), str(tmp_path / "model"), source_format)


@pytest.mark.parametrize(
    "match, expected",
    [("address", EXPECTED_BY_ADDRESS), ("person", EXPECTED_BY_PERSON)],
)
def test_matching_by_person_changes_the_ranking(spark, miniature_dir, match, expected):
    sources = read_sources(spark, miniature_dir)
    assert top_categories(build_model(sources, match)).collect() == expected
    assert (
        top_categories_from_sources(sources, customer_match=match).collect() == expected
    )


def test_every_order_line_is_loaded_or_rejected(spark, miniature_dir):
    reasons = sorted(
        row.reason
        for row in find_rejected_lines(read_sources(spark, miniature_dir)).collect()
    )
    assert reasons == [
        "no_customer",
        "no_date",
        "no_freight",
        "no_order",
        "no_product",
        "no_seller",
    ]
    assert len(reasons) + EXPECTED_ROW_COUNTS["fact_sales"] == len(
        MINIATURE_SHOP["order_items"]
    )


@pytest.mark.parametrize("source_format", SOURCE_FORMATS)
def test_refresh_from_each_source_format(spark, tmp_path, source_format):
    config = deliver(tmp_path, source_format)
    assert refresh(spark, config).report.collect() == EXPECTED_BY_ADDRESS
    assert {
        name: spark.read.parquet(f"{config.output_path}/{name}").count()
        for name in EXPECTED_ROW_COUNTS
    } == EXPECTED_ROW_COUNTS


def test_refresh_is_idempotent(spark, tmp_path, caplog):
    config = deliver(tmp_path, "zip")
    first_run_rows = {
        name: table.collect() for name, table in refresh(spark, config).model.items()
    }
    with caplog.at_level(logging.INFO, "starloom"):
        refresh(spark, config)
    assert "dim_customer with 3 rows" in caplog.text
    for name, table in read_model(spark, config.output_path).items():
        assert_rows_equal(table, first_run_rows[name])


@pytest.mark.parametrize("source_format", ["csv", "csv_parts", "zip", "csv_table"])
def test_missing_source_raises(spark, tmp_path, source_format):
    files = {
        name: text
        for name, text in make_csv_files(MINIATURE_SHOP).items()
        if name != "sellers.csv"
    }
    with pytest.raises(MissingSourceError, match="sellers"):
        refresh(spark, deliver(tmp_path, source_format, files))


@pytest.mark.parametrize("source_format", ["csv", "csv_parts"])
def test_missing_optional_source_loads_as_empty(spark, tmp_path, source_format):
    files = {
        name: text
        for name, text in make_csv_files(MINIATURE_SHOP).items()
        if name != "geolocation.csv"
    }
    result = refresh(
        spark,
        replace(
            deliver(tmp_path, source_format, files), optional_sources=["geolocation"]
        ),
    )
    assert (
        result.dimension_rows["dim_geolocation"] == 0
        and result.report.collect() == EXPECTED_BY_ADDRESS
    )


def test_unreadable_archive_leaves_stored_model_unchanged(spark, tmp_path):
    config = deliver(tmp_path, "zip")
    refresh(spark, config)
    Path(config.source_path, "late.zip").write_bytes(b"made up: no archive at all")
    with pytest.raises(Exception, match="unreadable archive .*late.zip"):
        refresh(spark, config)
    assert (
        top_categories(read_model(spark, config.output_path)).collect()
        == EXPECTED_BY_ADDRESS
    )


def test_source_failing_blocking_rule_leaves_stored_model_unchanged(spark, tmp_path):
    config = deliver(tmp_path, "parquet")
    run_id = refresh(spark, config).run_id
    rule = {
        "check": "references",
        "table": "shop_orders",
        "columns": ["customer_id"],
        "parent": "shop_customers",
    }
    quality = QualityConfig.from_mapping({"rules": [{**rule, "blocking": True}]})
    with pytest.raises(
        FailedCheckError, match="references of shop_orders.customer_id: 1 rows"
    ):
        refresh(spark, replace(config, quality=quality, customer_match="person"))
    assert get_refresh_status(spark, config.output_path)["run_id"] == run_id
    assert (
        top_categories(read_model(spark, config.output_path)).collect()
        == EXPECTED_BY_ADDRESS
    )


def test_files_with_missing_columns_are_reported(spark, tmp_path):
    files = make_csv_files(MINIATURE_SHOP) | {
        "orders.2.csv": "customer_id,order_id\nc1,o1\n"
    }
    config = deliver(tmp_path, "csv_table", files)
    assert refresh(spark, config).report.collect() == EXPECTED_BY_ADDRESS
    skipped_files_df = spark.read.parquet(f"{config.output_path}/files_left_out")
    assert_rows_equal(
        skipped_files_df,
        [("orders.2.csv", "orders", "order_status,order_purchase_timestamp")],
    )


def test_failed_refresh_is_reported_and_can_be_retried(spark, tmp_path):
    config = deliver(tmp_path, "parquet")
    sources = read_sources(spark, config.source_path)

    def fail_after_step(step):
        raise OSError(f"lost after {step}")

    with pytest.raises(OSError):
        refresh_from_sources(sources, config, on_step=fail_after_step)
    with pytest.raises(UnfinishedModelError, match="failed"):
        read_model(spark, config.output_path)
    refresh_from_sources(
        {**sources, "orders": sources["orders"].where("order_id = 'o3'")}, config
    )
    with pytest.raises(OSError):
        refresh_from_sources(sources, config, on_step=fail_after_step)
    assert (
        get_refresh_status(spark, config.output_path)["error"]
        == "lost after dimensions"
    )
    assert_rows_equal(
        row_counts(read_model(spark, config.output_path)),
        (EXPECTED_ROW_COUNTS | {"dim_date": 1, "fact_sales": 1}).items(),
    )
    refresh(spark, config)
    model = read_model(spark, config.output_path)
    assert_rows_equal(row_counts(model), EXPECTED_ROW_COUNTS.items())
    assert top_categories(model).collect() == EXPECTED_BY_ADDRESS


@pytest.mark.parametrize(
    "table, spoil, fault",
    [
        ("dim_seller", lambda df: df.union(df), "surrogate_key of dim_seller"),
        (
            "fact_sales",
            lambda df: df.withColumn("date_key", lit(1)),
            "references of fact_sales.date_key",
        ),
    ],
)
def test_invalid_keys_fail_validation(spark, miniature_dir, table, spoil, fault):
    sources = read_sources(spark, miniature_dir)
    model = build_model(sources)
    with pytest.raises(FailedCheckError, match=fault):
        validate_model({**model, table: spoil(model[table])}, sources)


def test_custom_dimensions_add_validated_foreign_keys_to_fact(
    spark, miniature_dir, tmp_path
):
    dimension_specs = [
        DimensionSpec(
            "dim_status", "orders", {"status": "upper(order_status)"}, "status_key"
        ),
        DimensionSpec(
            "dim_band", "order_items", {"is_dear": col("price") >= 100}, "band_key"
        ),
    ]
    quality = QualityConfig.from_mapping({"rules": []})
    config = RefreshConfig(
        miniature_dir,
        str(tmp_path),
        "parquet",
        dimensions=dimension_specs,
        quality=quality,
    )
    result = refresh(spark, config)
    query = """SELECT status, is_dear, count(*)
                  FROM fact_sales JOIN dim_status USING (status_key) JOIN dim_band USING (band_key) GROUP BY ALL"""
    expected = [
        ("DELIVERED", True, 1),
        ("CANCELED", False, 2),
        ("CANCELED", True, 1),
        ("LOST", False, 1),
    ]
    assert_rows_equal(query_model(result.model, query), expected)
    assert (
        result.checks.where(
            "passed AND column_names IN ('status_key', 'band_key')"
        ).count()
        == 4
    )


def test_refresh_reports_drift_since_previous_run(spark, miniature_dir, tmp_path):
    config = RefreshConfig(
        miniature_dir,
        str(tmp_path / "model"),
        "parquet",
        profiling_path=str(tmp_path / "profiles"),
    )
    sources = read_sources(spark, miniature_dir)
    assert refresh_from_sources(sources, config).drift is None
    doubled_price_df = sources["order_items"].withColumn("price", col("price") * 2)
    drift_df = refresh_from_sources(
        {**sources, "order_items": doubled_price_df}, config
    ).drift
    assert_rows_equal(
        drift_df.where("drifted").select("table_name", "column_name").distinct(),
        [("fact_sales", "price")],
    )


def test_source_drift_reports_nulls_dropped_from_model(spark, miniature_dir, tmp_path):
    config = RefreshConfig(
        miniature_dir,
        str(tmp_path / "model"),
        "parquet",
        profiling_path=str(tmp_path / "profiles"),
    )
    sources = read_sources(spark, miniature_dir)
    refresh_from_sources(sources, config)
    null_timestamp_df = sources["orders"].withColumn(
        "order_purchase_timestamp", lit(None).cast("timestamp_ntz")
    )
    drift_df = refresh_from_sources(
        {**sources, "orders": null_timestamp_df}, config
    ).source_drift.where("drifted AND metric LIKE '%share'")
    assert_rows_equal(
        drift_df.select("column_name", "old_value", "new_value"),
        [("order_purchase_timestamp", 0.2, 1.0)],
    )


def test_model_failing_blocking_rule_is_not_published(spark, tmp_path):
    config = deliver(tmp_path, "parquet")
    refresh(spark, config)
    quality = QualityConfig([], [NotNull("dim_customer", ["geo_key"], blocking=True)])
    with pytest.raises(FailedCheckError, match="dim_customer"):
        refresh(spark, replace(config, quality=quality, customer_match="person"))
    assert (
        top_categories(read_model(spark, config.output_path)).collect()
        == EXPECTED_BY_ADDRESS
    )


def test_release_interrupted_between_renames_reads_as_new_model(
    spark, tmp_path, monkeypatch
):
    config = deliver(tmp_path, "parquet")
    original_rename = releases.rename
    refresh(spark, config)

    def fail_on_fact_rename(session, source, target):
        if target == f"{config.output_path}/fact_sales":
            raise OSError("lost")
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(releases, "rename", fail_on_fact_rename)
        refresh(spark, replace(config, customer_match="person"))
    assert (
        top_categories(read_model(spark, config.output_path)).collect()
        == EXPECTED_BY_PERSON
    )
    assert refresh(spark, config).report.collect() == EXPECTED_BY_ADDRESS


def test_incomplete_delivery_does_not_overwrite_stored_sales(spark, tmp_path):
    files = [
        (name, name.split(".")[0], text)
        for name, text in make_csv_files(MINIATURE_SHOP).items()
    ]
    root = str(tmp_path / "model")
    refreshes.star_refresh_corrected(
        spark, write_exports(tmp_path, {"csv_files": files}), root
    )
    incomplete_dir = write_exports(
        tmp_path, {"csv_files": [file for file in files if file[1] != "sellers"]}
    )
    with pytest.raises(MissingSourceError, match="sellers"):
        refreshes.star_refresh_corrected(spark, incomplete_dir, root)
    assert top_categories(read_model(spark, root)).collect() == EXPECTED_BY_ADDRESS


@pytest.mark.parametrize("source_format", ["csv", "zip", "csv_table"])
def test_csv_is_parsed_once_into_scoped_temp_tables(spark, tmp_path, source_format):
    entries_before = list_names(spark, get_checkpoint_dir(spark))
    with work_scope(spark):
        for df in load_sources(spark, deliver(tmp_path, source_format)).values():
            assert (
                "FileScan parquet" in get_physical_plan(df)
                and "cast" not in get_physical_plan(df)
                and df.count() > 0
            )
    assert list_names(spark, get_checkpoint_dir(spark)) == entries_before


def test_report_prunes_daily_fact_partitions(spark, miniature_dir, tmp_path):
    result = refresh(
        spark,
        RefreshConfig(
            miniature_dir, str(tmp_path), "parquet", partition_fact_by_day=True
        ),
    )
    assert result.report.collect() == EXPECTED_BY_ADDRESS
    assert "dynamicpruning" in get_physical_plan(result.report)
    assert_rows_equal(
        read_model(spark, str(tmp_path))["fact_sales"], result.model["fact_sales"]
    )


def test_wide_export_of_stored_model_matches_sql(spark, awkward_dir, tmp_path):
    model = refresh(spark, RefreshConfig(awkward_dir, str(tmp_path), "parquet")).model
    assert_matches_sql(
        build_wide_sales(model), load_statement("sales_wide_export"), awkward_dir
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_zip_and_csv_refreshes_match_sql_over_parsed_sources(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)

    def write_parsed_sources(blocks_df, bind):
        sources = parse_sources_from_blocks(blocks_df, SOURCE_SCHEMAS, bind)
        return write_exports(
            tmp_path, {name: df.collect() for name, df in sources.items()}
        )

    archive_blocks_df = extract_archive_blocks(
        read_table(spark, data_dir, "archives"),
        {name: f"{name}.csv" for name in SOURCE_SCHEMAS},
    )
    report_df = refreshes.star_refresh_from_archives(spark, data_dir)
    assert_matches_sql(
        report_df,
        load_statement("top_categories"),
        write_parsed_sources(archive_blocks_df, "position"),
    )
    report_df = refreshes.star_refresh_corrected(spark, data_dir)
    csv_blocks_df = split_into_blocks(read_table(spark, data_dir, "csv_files"))
    assert_matches_sql(
        report_df,
        load_statement("revenue_by_group"),
        write_parsed_sources(csv_blocks_df, "name"),
    )


def test_cli_runs_with_example_config(spark, tmp_path, capsys):
    pytest.importorskip("yaml")
    settings = read_settings(str(Path(__file__).parents[1] / "conf" / "refresh.yaml"))
    files = make_csv_files(MINIATURE_SHOP)
    files["category_names.csv"] = files.pop("translation.csv")
    config = deliver(tmp_path, "csv", files)
    profiling_path = str(tmp_path / "profiles")
    settings["data"].update(
        source_path=config.source_path,
        output_path=config.output_path,
        profiling_path=profiling_path,
    )
    (tmp_path / "settings.json").write_text(json.dumps(settings))

    main(["refresh", str(tmp_path / "settings.json")])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|2018|Books|150.00|" in stdout
    assert "|references|shop_orders|customer_id|5|1|false|" in stdout
    (run_id,) = list_saved_runs(spark, profiling_path)
    profiled_tables = {
        row.table_name for row in read_profile(spark, profiling_path, run_id).collect()
    }
    assert profiled_tables == {*EXPECTED_ROW_COUNTS, "dim_order_status"}

    query = "SELECT sum(preco), (SELECT count_if(is_open) FROM dim_order_status) FROM fato_vendas"
    main(["sql", config.output_path, query])
    assert "|780.0|2|" in capsys.readouterr().out.replace(" ", "")

    for layout, table, amount_col in (
        ("wide", "sales_wide", "line_total"),
        ("portuguese", "Fato_Vendas", "preco"),
    ):
        main(["export", config.output_path, layout, str(tmp_path / "export")])
        assert (
            spark.read.parquet(str(tmp_path / "export" / table))
            .where(f"{amount_col} > 0")
            .count()
            == 5
        )


def test_cli_runs_builtin_queries(spark, miniature_dir, tmp_path, capsys):
    main(["list"])
    assert "top_categories" in capsys.readouterr().out
    main(
        ["query", "top_categories", miniature_dir, "--output", str(tmp_path / "result")]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), EXPECTED_BY_PERSON)
    main(["query", "star_pipeline", miniature_dir, "--root", str(tmp_path / "model")])
    assert (
        top_categories(read_model(spark, str(tmp_path / "model"))).collect()
        == EXPECTED_BY_ADDRESS
    )
    with pytest.raises(SystemExit, match="takes no --root"):
        main(["query", "dim_date", miniature_dir, "--root", str(tmp_path)])


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="unknown settings: ouput_path"):
        RefreshConfig.from_mapping({"data": {"source_path": "a", "ouput_path": "b"}})
    for name in ("source_format", "customer_match", "bind"):
        with pytest.raises(ValueError, match=name):
            replace(RefreshConfig("a", "b"), **{name: "other"})


@pytest.mark.parametrize(
    "mistake",
    [
        {"quality": QualityConfig([], [NotNull("shop_order", ["order_id"])])},
        {
            "quality": QualityConfig(
                [], [References("shop_orders", ["customer_id"], parent="shop_sellers")]
            )
        },
        {
            "dimensions": [
                DimensionSpec(
                    "dim_date", "orders", {"status": "order_status"}, "status_key"
                )
            ]
        },
        {
            "dimensions": [
                DimensionSpec(
                    "dim_status", "orders", {"status": "oder_status"}, "status_key"
                )
            ]
        },
    ],
    ids=["table", "parent column", "dimension name", "attribute"],
)
def test_invalid_table_and_column_names_are_rejected_before_any_write(
    spark, miniature_dir, tmp_path, mistake
):
    with pytest.raises((ValueError, AnalysisException)):
        refresh(
            spark, RefreshConfig(miniature_dir, str(tmp_path), "parquet", **mistake)
        )
    assert list(tmp_path.iterdir()) == []
