"""Tests that streaming queries match batch results regardless of input order, batch boundaries and restarts."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, input_file_name

from starloom.plans.rejects import explain_rejects
from starloom.queries import streams
from starloom.queries.sql import load_statement
from starloom.sources.parquet import read_table, table_path
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.storage.files import Journal
from starloom.storage.tables import LookupTable
from starloom.streaming.sales import get_fact_quarantine
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up import (
    MINIATURE_SHOP,
    make_edge_case_shop,
    write_exports,
    write_parquet,
)
from tests.settings import SIMULATED_SCALE_CONF

STREAMED_TABLES = {
    "stream_csv_ingest": ["csv_files"],
    "stream_order_status": ["order_changes"],
    "stream_geolocation_centroids": ["geolocation"],
    "stream_fact_load": ["order_items"],
    "stream_top_categories": ["order_items"],
    "stream_daily_revenue": ["orders"],
    "stream_order_lines_join": ["order_items", "orders"],
    "stream_dq_monitor": ["order_changes"],
}
NUM_PARTS = 3


class ArrivalSimulator:
    """Writes the edge-case dataset, shuffling the streamed tables and delivering them as separate part files."""

    def __init__(self, data_dir: Path, streamed_tables: list[str]):
        self.data_dir = str(data_dir)
        self.shop = make_edge_case_shop()
        self.streamed = streamed_tables
        for name, rows in self.shop.items():
            if name in streamed_tables:
                random.Random(3).shuffle(rows)
                Path(table_path(self.data_dir, name)).mkdir()
            else:
                write_parquet(table_path(self.data_dir, name), name, rows)

    def deliver(self, *parts: int) -> None:
        for part in parts:
            for name in self.streamed:
                write_parquet(
                    f"{table_path(self.data_dir, name)}/{part}.parquet",
                    name,
                    self.shop[name][part::NUM_PARTS],
                )


@pytest.fixture
def root(tmp_path):
    return tmp_path / "job"


def make_file_per_batch_stream(name: str, root: Path):
    """Return a built-in streaming query that reads one file per micro-batch and reuses `root` across runs."""
    return partial(getattr(streams, name), root=str(root), maxFilesPerTrigger=1)


def remove_last_commit(root: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch was written, forcing a replay."""
    commits_dir = root / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_without_input_returns_empty_result(spark, tmp_path, name):
    assert getattr(streams, name)(
        spark, ArrivalSimulator(tmp_path, STREAMED_TABLES[name]).data_dir
    ).isEmpty()


@pytest.mark.parametrize(
    "name, second_table",
    [
        ("stream_fact_load", "quarantine"),
        ("stream_top_categories", "report"),
        ("stream_dq_monitor", "table"),
        ("stream_order_lines_join", "table"),
        ("stream_order_lines_join", "orders"),
    ],
)
def test_recovers_from_crash_between_table_commits(
    spark, tmp_path, root, monkeypatch, name, second_table
):
    query = make_file_per_batch_stream(name, root)
    simulator = ArrivalSimulator(tmp_path, STREAMED_TABLES[name])
    simulator.deliver(*range(NUM_PARTS))
    original_add = Journal.add

    def add_or_crash(journal, entry, number=None):
        if number == 1 and journal.folder.startswith(f"{root}/{second_table}/"):
            raise OSError("lost")
        original_add(journal, entry, number)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Journal, "add", add_or_crash)
        query(spark, simulator.data_dir)
    assert_matches_sql(
        query(spark, simulator.data_dir), load_statement(name), simulator.data_dir
    )


def test_rejected_order_lines_are_quarantined(spark, awkward_dir, root):
    streams.stream_fact_load(spark, awkward_dir, str(root))
    quarantined_df = get_fact_quarantine(
        read_table(spark, awkward_dir, "order_items"), str(root)
    ).read()
    assert_matches_sql(quarantined_df, load_statement("fact_rejects"), awkward_dir)


def test_skewed_join_key_is_split_across_tasks(spark, tmp_path, configure):
    configure(SIMULATED_SCALE_CONF | {"spark.sql.files.maxPartitionBytes": "64k"})
    order_id_expr = "if(id % 3 = 0, '0', string(id % 999))"
    lines_df = spark.range(0, 30_000, 1, 16).selectExpr(
        order_id_expr, "int(id)", "md5(string(id))", "'s'", "1D", "2D"
    )
    orders_df = spark.range(999).selectExpr(
        "string(id)", "'c'", "'created'", "TIMESTAMP_NTZ '2018-01-01'"
    )
    for name, df in {"order_items": lines_df, "orders": orders_df}.items():
        df.toDF(*SOURCE_SCHEMAS[name].names).write.parquet(
            table_path(str(tmp_path), name)
        )
    joined_df = streams.stream_order_lines_join(spark, str(tmp_path))
    rows_per_file = [
        count for _, count in joined_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 30_000 and max(rows_per_file) < 3_000


def test_point_lookup_across_batches_avoids_full_scan(spark, root, configure):
    ranges = (
        spark.range(start, start + 10_000, 1, 1) for start in range(0, 200_000, 10_000)
    )
    batches = [ids_df.withColumn("order_id", col("id") % 50_000) for ids_df in ranges]
    lookup_table = LookupTable(spark, str(root), batches[0].schema, "order_id")
    for batch_id, batch_df in enumerate(batches):
        lookup_table.append(batch_df, batch_id)
    configure({"spark.sql.adaptive.enabled": "false"})
    matched_df = lookup_table.matching(batches[0].where("order_id = 7"))
    assert sorted(row.id for row in matched_df.collect()) == [
        7,
        50_007,
        100_007,
        150_007,
    ]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 25_000
    assert (
        len({Path(file).parent for file in matched_df.inputFiles() if "batch=" in file})
        == 6
    )


def test_only_candidate_rejects_are_checked_for_quarantine(
    spark, tmp_path, monkeypatch
):
    valid_lines = [("o1", item_id, "p1", "s1", 1.0, 1.0) for item_id in range(1000)]
    invalid_lines = [
        ("lost", 1, "p1", "s1", 1.0, 1.0),
        ("o1", 1, None, "s1", 1.0, 1.0),
        ("o1", 1, "p1", "s1", 1.0, None),
    ]
    data_dir = write_exports(
        tmp_path, MINIATURE_SHOP | {"order_items": valid_lines + invalid_lines}
    )
    root = str(tmp_path / "load")
    checked_counts = []

    def explain_rejects_spy(lines_df, *parents):
        checked_counts.append(lines_df.count())
        return explain_rejects(lines_df, *parents)

    monkeypatch.setattr("starloom.streaming.sales.explain_rejects", explain_rejects_spy)
    assert streams.stream_fact_load(spark, data_dir, root).count() == len(valid_lines)
    assert checked_counts == [len(invalid_lines)]
    quarantined_df = get_fact_quarantine(
        read_table(spark, data_dir, "order_items"), root
    ).read()
    assert_rows_equal(
        quarantined_df,
        [
            (*line, reason)
            for line, reason in zip(
                invalid_lines, ("no_order", "no_product", "no_freight")
            )
        ],
    )
