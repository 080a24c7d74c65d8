"""Synthetic source exports for tests, including deliberately corrupted values and files."""

import csv
import io
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.sources.parquet import table_path
from starloom.sources.schemas import SOURCE_SCHEMAS, TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
at = datetime.fromisoformat

# Small enough to compute every expected result by hand.
MINIATURE_SHOP = {
    "geolocation": [
        (1001, -23.5, -46.5, "a", "SP"),
        (1001, -23.5, -46.5, "a", "SP"),
        (1001, -22.0, -45.0, "a", "SP"),
        (2002, -20.0, None, "b", "RJ"),
        (None, -1.0, -1.0, "x", "XX"),
    ],
    "customers": [
        ("c1", "u1", 1001, "a", "SP"),
        ("c2", "u1", 2002, "b", "RJ"),
        ("c3", "u2", 9998, "z", "MG"),
        ("c4", "u2", 9999, "z", "MG"),
    ],
    "sellers": [("s1", 1001, "a", "SP"), ("s2", 9999, "z", "MG")],
    "products": [
        ("p1", "cama_mesa", 1, 1, 1),
        ("p2", "livros", 1, 1, 1),
        ("p3", "outros", 1, 1, 1),
        ("p4", None, 1, 1, 1),
    ],
    "translation": [("cama_mesa", "bed_table"), ("livros", "books")],
    "orders": [
        ("o1", "c1", "delivered", at("2018-01-01 00:00:00")),
        ("o2", "c3", "canceled", at("2018-12-31 23:59:59")),
        ("o3", "c4", "lost", at("2017-12-31 23:59:59")),
        ("o4", "c3", "shipped", None),
        ("o5", "ghost", None, at("2018-06-01 12:00:00")),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", 100.0, 10.0),
        ("o2", 1, "p2", "s2", 70.0, 5.0),
        ("o2", 2, "p2", "s2", 70.0, 5.0),
        ("o2", 3, "p3", "s1", 500.0, 0.0),
        ("o2", 4, "p9", "s1", 1.0, 1.0),
        ("o2", 5, "p1", "s9", 1.0, 1.0),
        ("o2", 6, "p1", "s1", 1.0, None),
        ("o3", 1, "p1", "s1", 40.0, 4.0),
        ("o4", 1, "p1", "s1", 1.0, 1.0),
        ("o5", 1, "p1", "s1", 1.0, 1.0),
        ("o9", 1, "p1", "s1", 1.0, 1.0),
    ],
}


def write_parquet(path: Path | str, table_name: str, rows: Sequence[Sequence]) -> None:
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_exports(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every table to ``data_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        write_parquet(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def read_export_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def csv_text(header: Sequence[str], rows: Sequence[Sequence], **dialect) -> str:
    buffer = io.StringIO()
    formatted_rows = [
        ["NaN" if value != value else value for value in row] for row in rows
    ]
    csv.writer(buffer, **dialect).writerows([header, *formatted_rows])
    return buffer.getvalue()


def make_csv_files(tables: Mapping[str, Sequence[Sequence]]) -> dict[str, str]:
    """Return ``{"<source>.csv": text}`` for the source tables in ``tables``."""
    sources = (name for name in SOURCE_SCHEMAS if name in tables)
    return {
        f"{name}.csv": csv_text(SOURCE_SCHEMAS[name].names, tables[name])
        for name in sources
    }


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_shop(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate random tables from small value pools, so nulls, duplicates, ties and orphan keys are common."""
    rng = random.Random(seed)

    def make_ids(prefix, count):
        edge_case_ids = [
            None,
            "",
            f"{prefix.upper()}1",
            "shared",
            "\U0001f600",
            "\uff5e",
        ]
        return [f"{prefix}{number}" for number in range(count)] + edge_case_ids

    def make_rows(count, *pools):
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def make_change_log(rows):
        delays = [timedelta(hours=hours) for hours in (0, 1, 24, 24.01, 500, 9000)]
        change_ids = rng.sample(range(10 * len(rows)), len(rows))
        log = [
            (
                n,
                *row,
                (changed_at := rng.choice(timestamps)),
                changed_at + rng.choice(delays),
            )
            for n, row in zip(change_ids, rows)
        ]
        return log + rng.sample(log, len(log) // 10)

    boundary_times = [
        "2017-01-01",
        "2017-10-15 00:30",
        "2017-12-31 23:59:59.999999",
        "2018-01-01",
        "2018-02-17 23:30",
    ]
    boundary_times += [
        "2018-10-01",
        "2018-11-04",
        "2018-12-31 23:59:59",
        "2019-01-01",
        "2019-01-28 12:00",
        "2019-03-30",
    ]
    timestamps = [
        *map(at, boundary_times),
        *(at("2016-11-01") + timedelta(hours=rng.randrange(20000)) for _ in range(25)),
    ]
    zip_codes = [None, 0, 1, 2, 3, 4, 5, 6, 7, -1, 2**31 - 1]
    cities = [
        None,
        "",
        " ",
        "São Tomé",
        "São Tomé",
        " SAO \t TOME ",
        'a,"b"',
        "a|1:b",
        "~",
        "x" * 2100,
    ]
    states = [None, "", "SP", "sp", "RJ"]
    statuses = [
        None,
        "",
        "delivered",
        "delivered",
        "shipped",
        "approved",
        "canceled",
        "Delivered",
        " shipped",
        "lost",
    ]
    categories = [None, "", "K1", " k1", *(f"k{number}" for number in range(13))]
    translations = [
        None,
        "",
        "n/a",
        "_",
        "3d_mazes",
        "plug-in",
        "baker's_trays",
        "ÉCLAIR__moulds",
        *"abcdefghijk",
    ]
    amounts = [
        None,
        NAN,
        0.0,
        -0.0,
        -5.0,
        0.1,
        0.2,
        1.005,
        2.675,
        9999.99,
        *(10 + n / 4 for n in range(30)),
    ]
    counts = [None, 0, -3, 1, 2, 3, 2**31 - 1]
    order_pools = (make_ids("o", 70), make_ids("c", 30), statuses, [None, *timestamps])
    customer_pools = (
        make_ids("c", 28),
        make_ids("u", 20),
        [*zip_codes, 8, 9],
        cities,
        states,
    )
    tables = {
        "customers": make_rows(45, *customer_pools),
        "sellers": make_rows(18, make_ids("s", 8), [*zip_codes, 8], cities, states),
        "products": make_rows(
            50, make_ids("p", 30), categories, counts, counts, counts
        ),
        "orders": make_rows(110, *order_pools),
        "order_items": make_rows(
            260,
            make_ids("o", 75),
            [None, 1, 2, 3],
            make_ids("p", 32),
            make_ids("s", 9),
            amounts,
            amounts,
        ),
        "translation": make_rows(30, categories, translations),
        "geolocation": make_rows(
            70,
            zip_codes,
            [None, 0.0, -10.0, -10.1, -10.25],
            [None, -50.0, -50.1, -50.3],
            cities,
            states,
        ),
        "order_changes": make_change_log(
            make_rows(90, [f"o{n}" for n in range(45, 80)], *order_pools[1:])
        ),
        "customer_changes": make_change_log(
            make_rows(
                70,
                [f"c{n}" for n in range(18, 33)],
                *customer_pools[1:],
                [False] * 3 + [True],
            )
        ),
    }
    infinite_amounts = [(INF, 1.0), (1.0, -INF)] * 2
    tables["order_items"] += [
        (f"o{n}", 9, f"p{n}", f"s{n}", *pair) for n, pair in enumerate(infinite_amounts)
    ]
    tables["geolocation"] += [
        (8, NAN, 1.0, "far", "XX"),
        (8, 89.9, 179.9, "far", "XX"),
        (10, 1.0, None, None, None),
    ]
    tables["csv_files"] = [
        file
        for name in SOURCE_SCHEMAS
        for file in _make_malformed_files(name, tables[name], rng)
    ]
    tables["csv_files"] += [
        (f"again_{name}", *rest) for name, *rest in tables["csv_files"][:2]
    ]
    tables["csv_files"] += [
        ("notes.csv", "notes", "a,b\n1,2,3\n"),
        ("void.csv", "orders", ""),
        ("gap.csv", "orders", "\nx\n"),
    ]
    tables["archives"] = [
        (
            f"{file_name}.zip",
            make_zip({f"x/{source}.csv": text, "x/": "", f"old_{source}.csv": text}),
        )
        for file_name, source, text in tables["csv_files"]
    ] + [
        ("cut.zip.tmp", make_zip(make_csv_files(tables))[:200]),
        ("nothing.zip", make_zip({})),
    ]
    order_item_pools = (
        [f"o{n}" for n in range(25)],
        [1, 2, 4],
        make_ids("p", 32),
        make_ids("s", 9),
        amounts,
        amounts,
    )
    tables["order_item_changes"] = make_change_log(
        make_rows(120, *order_item_pools, [False] * 3 + [True])
    )
    tables["next_sellers"] = tables["sellers"][2:] + make_rows(
        2, make_ids("s", 9), zip_codes, cities, states
    )
    tables["next_products"] = tables["products"][3:] + make_rows(
        4, make_ids("p", 32), categories, counts, counts, [None]
    )
    tables["next_geolocation"] = [
        row for row in tables["geolocation"] if row[0] != 3
    ] + [(9, -10.0, -50.0, "new", "SP")]
    return tables


def _make_malformed_files(
    source: str, rows: Sequence[tuple], rng: random.Random
) -> list[tuple[str, str, str]]:
    """Split a source into CSV files with schema drift, invalid values, missing or extra fields, and blank lines."""
    columns = SOURCE_SCHEMAS[source].names
    dirty_values = [
        "s/n",
        "12-000",
        "99999999999",
        "12,50",
        "$ 1.5",
        " 7",
        "+007",
        "1.5",
    ]
    dirty_values += ["2018-02-30", "2018-1-2 3:4:5", "2018"]
    headers = [columns, columns, [*columns, "note"], [columns[0], "lot", *columns[1:]]]
    headers += [columns[::-1], columns[:-1], [*columns, columns[-1]]]
    files = [(f"{source}_header_only.csv", source, ",".join(columns))]
    for index, header in enumerate(headers):
        records = []
        for row in rows[index :: len(headers)]:
            values = dict(zip(columns, row))
            record = [
                (
                    rng.choice(dirty_values)
                    if rng.random() < 0.05
                    else values.get(name, "x")
                )
                for name in header
            ]
            records.append(
                rng.choice([record] * 12 + [record[:-1], [*record, "more"], []])
            )
        dialect = {
            "lineterminator": "\r\n" if index % 2 else "\n",
            "quoting": csv.QUOTE_ALL if index % 3 == 1 else 0,
        }
        text = ("\ufeff" if index < 2 else "") + csv_text(header, records, **dialect)
        files.append(
            (
                f"{source}_{index}.csv",
                source,
                text.rstrip("\r\n") if index == 2 else text,
            )
        )
    return files
