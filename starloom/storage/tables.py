"""Parquet tables updated in numbered batches, with atomic and idempotent commits.

Plain Parquet can't be updated while it is being read, and a partial write leaves it corrupt.
Here each batch writes ``<root>/data/batch=<number>`` and then commits a journal entry. Readers see
the previous snapshot until that commit, and any replay of the batch after it is skipped.
Batch IDs must increase, and a table supports one writer at a time. Committed batches are never deleted.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starloom.functions.keys import all_null
from starloom.operators.joins import with_match, without_match
from starloom.operators.rows import latest_per_key, empty_df
from starloom.storage.files import Journal, list_names
from starloom.storage.lookups import BUCKET_COLUMN, matching, write_for_lookups
from starloom.storage.sinks import overwrite_parquet
from starloom.storage.workspace import work_scope, materialize

_BATCH_COLUMN = "batch"
# Compaction rewrites a keyed table's base once the stored upserts reach this fraction of its row count.
_REWRITE_THRESHOLD = 0.25


class BatchTable:
    """Base class for tables with a schema, one directory per batch and a journal of committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by = partition_by
        self._data = f"{root}/data"
        self._journal = Journal(spark, f"{root}/batches")

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 for a new table."""
        return self._journal.last_number()

    def has(self, batch: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch <= self.last_batch()

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories. They are safe to delete when no job is using the table."""
        stored = {
            leaf
            for folder in list_names(self.spark, self._data)
            for leaf in self._leaves(folder)
        }
        active = set(self._folders())
        return [
            f"{self._data}/{leaf}"
            for leaf in sorted(stored - active)
            if leaf.partition("/")[0] not in active
        ]

    def _folders(self) -> list[str]:
        """List the directories in the current snapshot."""
        return self._journal.last().get("folders", [])

    def _leaves(self, folder: str) -> list[str]:
        """List a batch's partition directories, or the batch directory itself if the table is unpartitioned."""
        if not self.partition_by:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in list_names(self.spark, f"{self._data}/{folder}")
            if "=" in name
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given directories, including each row's batch ID."""
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not folders:
            return empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _write(self, rows: DataFrame, batch: int) -> str:
        """Write a batch, overwriting any output from a failed attempt, and return its directory."""
        partition_cols = [self.partition_by] if self.partition_by else []
        overwrite_parquet(
            rows.to(self.schema),
            f"{self._data}/{_batch_partition_dir(batch)}",
            partition_cols,
        )
        return _batch_partition_dir(batch)

    def _publish(self, batch: int, folders: Sequence[str]) -> None:
        self._journal.add({"folders": list(folders)}, batch)


class AppendTable(BatchTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append one batch of rows."""
        if not self.has(batch):
            self._publish(batch, [self._write(rows, batch)])

    def read(self, batch: int | None = None) -> DataFrame:
        """Read all rows, or only those appended by ``batch``."""
        return self._read(
            batch_id
            for batch_id in self._journal.numbers()
            if batch in (None, batch_id)
        )

    def read_before(self, batch: int) -> DataFrame:
        """Read the table as it was before ``batch``."""
        return self._read(
            batch_id for batch_id in self._journal.numbers() if batch_id < batch
        )

    def read_after(self, batch: int) -> DataFrame:
        """Read the rows appended after ``batch``."""
        return self._read(
            batch_id for batch_id in self._journal.numbers() if batch_id > batch
        )

    def _read(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._scan([_batch_partition_dir(batch) for batch in batch_ids]).drop(
            _BATCH_COLUMN
        )

    def _folders(self) -> list[str]:
        return [_batch_partition_dir(batch) for batch in self._journal.numbers()]


class LookupTable(BatchTable):
    """An append-only table for lookups by ``key``, whose read cost scales with the keys requested.

    Uses tiered compaction: whenever ``fan_in`` directories hold the same number of batches, they are merged.
    This keeps the directory count low and rewrites each row only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: str,
        fan_in: int = 8,
    ):
        super().__init__(
            spark,
            root,
            StructType([*schema, StructField(BUCKET_COLUMN, IntegerType())]),
        )
        self.key = key
        self.fan_in = fan_in

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append one batch of rows."""
        if self.has(batch):
            return
        folders = self._folders()
        levels = self._journal.last().get("levels", [])
        level = 0
        num_to_merge = self.fan_in - 1
        while levels[-num_to_merge:] == [level] * num_to_merge:
            rows = rows.unionByName(
                self._scan(folders[-num_to_merge:]).drop(_BATCH_COLUMN, BUCKET_COLUMN)
            )
            folders = folders[:-num_to_merge]
            levels = levels[:-num_to_merge]
            level = level + 1
        write_for_lookups(rows, self.key, f"{self._data}/{_batch_partition_dir(batch)}")
        self._journal.add(
            {
                "folders": [*folders, _batch_partition_dir(batch)],
                "levels": [*levels, level],
            },
            batch,
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``."""
        return matching(
            self._scan(self._folders()).drop(_BATCH_COLUMN), self.key, keys_df
        )


class KeyedTable(BatchTable):
    """A merge-on-read table whose upsert cost scales with the batch size rather than the table size.

    Upserts are stored as deltas alongside the base. At ``compact_after`` directories the deltas are
    compacted into one, or merged into the base if they are large enough to justify rewriting it. For
    each key the highest ``version`` takes precedence, with ties broken by the latest batch, so a
    late-arriving stale change never overwrites a newer one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str] = (),
        compact_after: int = 8,
    ):
        super().__init__(spark, root, schema)
        self.key = list(key)
        self.version = list(version)
        self.compact_after = compact_after

    def load(self, rows: DataFrame, batch: int = 0) -> None:
        """Overwrite the table with ``rows``. Duplicate keys remain until an upsert replaces them."""
        if not self.has(batch):
            self._publish(batch, [self._write(rows, batch)])

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Insert or update ``rows`` by key. Without version columns, keys must be unique within the batch."""
        if self.has(batch):
            return
        rows = rows.select(*self.schema.names)
        folders = self._folders()
        if len(folders) >= self.compact_after:
            self._compact(folders, rows, batch)
        else:
            latest_df = (
                latest_per_key(rows, self.key, self.version) if self.version else rows
            )
            self._publish(batch, [*folders, self._write(latest_df, batch)])

    def accumulate(
        self, rows: DataFrame, batch: int, derived: Mapping[str, Column] | None = None
    ) -> None:
        """Add ``rows`` to the running totals. Each non-key column is either summed or ``derived`` from the sums."""
        derived = dict(derived or {})
        sum_cols = [
            name
            for name in self.schema.names
            if name not in self.key and name not in derived
        ]
        sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
        with work_scope(self.spark):
            totals = rows.groupBy(*self.key).agg(*sum_exprs)
            if self._folders():
                totals = materialize(totals, "batch-totals")
                existing_totals = with_match(
                    self.read(), totals, self.key, nulls_match=True
                ).select(*totals.columns)
                totals = (
                    totals.union(existing_totals).groupBy(*self.key).agg(*sum_exprs)
                )
            self.upsert(totals.withColumns(derived), batch)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        folders = self._folders()
        base = self._scan(folders[:1])
        return (
            self._merge(base, self._scan(folders[1:]))
            if len(folders) > 1
            else base.drop(_BATCH_COLUMN)
        )

    def _compact(self, folders: Sequence[str], rows: DataFrame, batch: int) -> None:
        base = self._scan(folders[:1])
        upserts = self._scan(folders[1:])
        changes = upserts.unionByName(rows.withColumn(_BATCH_COLUMN, lit(batch)))
        if upserts.count() >= base.count() * _REWRITE_THRESHOLD:
            self.load(self._merge(base, changes), batch)
        else:
            self._publish(
                batch, [folders[0], self._write(self._winners(changes), batch)]
            )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, [*self.version, _BATCH_COLUMN])

    def _merge(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        candidates = changes
        if self.version:
            # Unversioned base rows never take precedence, and predicate pushdown skips files that hold only those.
            versioned_df = base.where(~all_null(self.version))
            candidates = changes.unionByName(
                with_match(versioned_df, changes, self.key, nulls_match=True)
            )
        unchanged_df = without_match(base, changes, self.key, nulls_match=True)
        return unchanged_df.unionByName(self._winners(candidates)).drop(_BATCH_COLUMN)


class PartitionedTable(BatchTable):
    """A table partitioned by a date or integer column and updated by overwriting whole partitions."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: str,
    ):
        super().__init__(spark, root, schema, partition_by)

    def replace(self, values: Iterable, rows: DataFrame, batch: int) -> None:
        """Overwrite the partitions present in ``rows``, and clear any others listed in ``values``."""
        if self.has(batch):
            return
        written = self._leaves(self._write(rows, batch))
        replaced = {*map(str, values), *map(_partition_value, written)}
        self._publish(
            batch,
            [path for path in self._folders() if _partition_value(path) not in replaced]
            + written,
        )

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read all rows, or only the partitions listed in ``values``."""
        folders = self._folders()
        if values is not None:
            requested_values = set(map(str, values))
            folders = [
                folder
                for folder in folders
                if _partition_value(folder) in requested_values
            ]
        return self._scan(folders).drop(_BATCH_COLUMN)


def _batch_partition_dir(batch: int) -> str:
    return f"{_BATCH_COLUMN}={batch}"


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
