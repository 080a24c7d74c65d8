"""Tests for reading CSV files and ZIP archives. The corrupt files used here are synthetic."""

import io
import zipfile

import pytest
from pyspark.sql.types import StructType

from starloom.queries import deliveries
from starloom.sources.archives import (
    extract_archive_blocks,
    audit_archives,
    read_archives,
    unpack_incrementally,
)
from starloom.sources.csv import (
    explode_block_records,
    split_into_blocks,
    read_blocks,
    read_csv,
    read_csv_texts,
)
from starloom.sources.parquet import read_table
from starloom.sources.quarantine import QUARANTINE, load_with_quarantine
from starloom.sources.schemas import SOURCE_SCHEMAS, TABLE_SCHEMAS
from tests.comparison import assert_rows_equal
from tests.made_up import at, make_edge_case_shop, csv_text, read_export_rows, make_zip

MEMBERS = {name: f"{name}.csv" for name in SOURCE_SCHEMAS}


def make_archives_df(spark, archives):
    return spark.createDataFrame(list(archives.items()), TABLE_SCHEMAS["archives"])


def read_natively(spark, path, schema, bind):
    return read_csv(spark, str(path), schema, bind)


def read_in_blocks(spark, path, schema, bind):
    return read_blocks(
        split_into_blocks(read_csv_texts(spark, str(path), "any"), block_lines=3),
        schema,
        bind,
    )


both_readers = pytest.mark.parametrize("read", [read_natively, read_in_blocks])


@both_readers
def test_inserted_column_affects_binding_by_position_but_not_by_name(
    spark, tmp_path, read
):
    (tmp_path / "a.csv").write_text("k,when,x,y\na,2018-01-01 10:00:00,1.5,2.5\n")
    schema = StructType.fromDDL("k string, x double, y double")
    assert_rows_equal(read(spark, tmp_path, schema, "position"), [("a", None, 1.5)])
    assert_rows_equal(read(spark, tmp_path, schema, "name"), [("a", 1.5, 2.5)])


@both_readers
@pytest.mark.parametrize("bind", ["name", "position"])
def test_parses_csv_dialect(spark, tmp_path, read, bind):
    text = '\ufeff"n",t\r\n01037," a,""b"" "\r\n\r\nzz,""\n7\n8,back\\slash,extra\n,é'
    (tmp_path / "a.csv").write_bytes(text.encode())
    expected = [
        (1037, ' a,"b" '),
        (None, None),
        (7, None),
        (8, "back\\slash"),
        (None, "é"),
    ]
    assert_rows_equal(
        read(spark, tmp_path, StructType.fromDDL("n int, t string"), bind), expected
    )


@both_readers
def test_csv_round_trip_preserves_rows(spark, tmp_path, read):
    rows = [
        tuple(None if value == "" else value for value in row)
        for row in make_edge_case_shop()["customers"]
    ]
    schema = SOURCE_SCHEMAS["customers"]
    (tmp_path / "a.csv").write_bytes(csv_text(schema.names, rows).encode())
    assert_rows_equal(read(spark, tmp_path, schema, "name"), rows)


def test_native_reader_rejects_missing_column_and_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(ValueError, match="lacks the columns z"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("x int, z int"))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("x int, y int")).collect()
    assert_rows_equal(
        read_in_blocks(spark, tmp_path, StructType.fromDDL("x int, y int"), "name"),
        [(1, 2)] * 2,
    )


def test_records_are_independent_of_block_size_and_source_format(spark, awkward_dir):
    def collect_records(blocks_df):
        records_df = explode_block_records(blocks_df).where("source_name <> 'notes'")
        return records_df.select(
            "source_name", "header", "line_no", "line", "fields"
        ).collect()

    files_df, archives_df = (
        read_table(spark, awkward_dir, name) for name in ("csv_files", "archives")
    )
    expected = collect_records(split_into_blocks(files_df))
    assert len(expected) > 500
    assert_rows_equal(
        collect_records(split_into_blocks(files_df, block_lines=2)), expected
    )
    assert_rows_equal(
        collect_records(extract_archive_blocks(archives_df, MEMBERS)), expected
    )
    assert_rows_equal(
        collect_records(extract_archive_blocks(archives_df, MEMBERS, block_bytes=16)),
        expected,
    )


def extract_archives(data_dir):
    """Map each archive name to a dict of member names and contents, or to None if the archive is unreadable."""
    contents = {}
    for name, data in read_export_rows(data_dir, "archives"):
        try:
            with zipfile.ZipFile(io.BytesIO(data)) as archive:
                contents[name] = {
                    member: archive.read(member)
                    for member in archive.namelist()
                    if member[-1] != "/"
                }
        except zipfile.BadZipFile:
            contents[name] = None
    return contents


def test_zip_scan_matches_extracted_files(spark, any_dir):
    files = [
        (name, "geolocation", content.decode())
        for name, members in extract_archives(any_dir).items()
        if name.endswith(".zip")
        for member, content in members.items()
        if member.split("/")[-1] == "geolocation.csv"
    ]
    blocks_df = split_into_blocks(
        spark.createDataFrame(files, TABLE_SCHEMAS["csv_files"])
    )
    expected_df = read_blocks(
        blocks_df, SOURCE_SCHEMAS["geolocation"], "position", ["file_name"]
    )
    assert_rows_equal(deliveries.zip_csv_scan(spark, any_dir), expected_df)


def test_archive_audit(spark, any_dir):
    def summarize_archive(members):
        if members is None:
            return False, None, None, None, None
        source_contents = [
            content
            for name, content in members.items()
            if name.split("/")[-1] in MEMBERS.values()
        ]
        record_count = sum(
            1
            for content in source_contents
            for line in content.splitlines()[1:]
            if line
        )
        return (
            True,
            len(members),
            sum(map(len, members.values())),
            len(source_contents),
            record_count,
        )

    expected = [
        (name, *summarize_archive(members))
        for name, members in extract_archives(any_dir).items()
    ]
    assert_rows_equal(deliveries.archive_audit(spark, any_dir), expected)


VALID_ZIP = make_zip(
    {"orders.csv": "h\nabcdef\n" * 9, "notes.txt": "uvwxyz"}, zipfile.ZIP_STORED
)


@pytest.mark.parametrize(
    "damaged",
    [b"", VALID_ZIP[:-30], VALID_ZIP.replace(b"abcdef", b"abcdeX", 1)],
    ids=["empty", "cut", "checksum"],
)
def test_unreadable_archive_is_reported_by_name(spark, damaged):
    archives_df = make_archives_df(spark, {"good.zip": VALID_ZIP, "bad.zip": damaged})
    audit_df = audit_archives(archives_df, []).select("archive_name", "readable")
    assert_rows_equal(audit_df, [("good.zip", True), ("bad.zip", False)])
    with pytest.raises(Exception, match="unreadable archive bad.zip"):
        extract_archive_blocks(archives_df, MEMBERS).collect()


def test_audit_verifies_non_source_members(spark):
    archives_df = make_archives_df(
        spark, {"a.zip": VALID_ZIP.replace(b"uvwxyz", b"uvwxyX")}
    )
    assert not audit_archives(archives_df, MEMBERS.values()).first().readable


def test_staging_tracks_source_changes_and_extracts_each_archive_once(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    staging_dir = tmp_path / "staging"
    source_dir.mkdir()

    def extract_lines():
        blocks_df = unpack_incrementally(
            read_archives(spark, str(source_dir)), MEMBERS, str(staging_dir)
        )
        return sorted(row.line for row in explode_block_records(blocks_df).collect())

    (source_dir / "a.zip").write_bytes(make_zip({"orders.csv": "h\nfirst\n"}))
    assert extract_lines() == extract_lines() == ["first"]
    (source_dir / "b.zip").write_bytes(make_zip({"orders.csv": "h\nsecond\n"}))
    assert extract_lines() == ["first", "second"]
    (source_dir / "a.zip").write_bytes(make_zip({"orders.csv": "h\ncorrected\n"}))
    assert extract_lines() == ["corrected", "second"]
    (source_dir / "b.zip").unlink()
    assert extract_lines() == ["corrected"]
    assert spark.read.parquet(str(staging_dir / "data")).count() == 3


def test_timestamp_parsing_is_lenient_in_native_reader_and_strict_in_block_reader(
    spark, tmp_path
):
    timestamps = [
        "2018-11-04 00:05:07",
        "2018-11-04T00:05:07.250",
        "2018-11-04T00:05:07.250000Z",
        "2018-11-04",
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(
            ["time", *timestamps, "2018-02-30", "04/11/2018 00:05", "30/02/2018 00:05"]
        )
    )
    schema = StructType.fromDDL("time timestamp_ntz")

    def collect_timestamps(df):
        return [row.time for row in df.dropna().collect()]

    assert collect_timestamps(read_csv(spark, str(tmp_path), schema)) == [
        at(ts.rstrip("Z")) for ts in timestamps
    ]
    assert collect_timestamps(
        read_csv(spark, str(tmp_path), schema, time_format="dd/MM/yyyy HH:mm")
    ) == [at("2018-11-04 00:05")]
    assert set(collect_timestamps(read_in_blocks(spark, tmp_path, schema, "name"))) == {
        at(timestamps[0]),
        at(timestamps[3]),
    }


def test_malformed_records_are_quarantined(spark, tmp_path):
    text = "seller_city,seller_id,seller_zip_code_prefix\nx,s1,007\n\ny,s2,s/n\nz,s3\nz,s4,1,2\n,s5,\n"
    files_df = spark.createDataFrame(
        [("f", "sellers", text)], TABLE_SCHEMAS["csv_files"]
    )
    tables = load_with_quarantine(files_df, SOURCE_SCHEMAS, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/sellers"),
        [("s1", 7, "x", None), ("s5", None, None, None)],
    )
    assert_rows_equal(tables["orders"], [])
    assert_rows_equal(
        tables[QUARANTINE],
        [
            ("f", 4, "bad_value", "seller_zip_code_prefix", "y,s2,s/n"),
            ("f", 5, "too_few_fields", None, "z,s3"),
            ("f", 6, "too_many_fields", None, "z,s4,1,2"),
        ],
    )
