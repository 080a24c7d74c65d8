"""Publish multiple tables in a single commit, keeping them readable even if a run fails.

A run builds its tables under ``<root>/_builds/<run>``. One journal entry then commits them all, and each
is renamed to ``<root>/<table>``, where external tools expect it. Between the commit and the rename, readers
load a table from its build directory. Previous versions move to ``<root>/_replaced/<run>`` for rollback.
The owner is responsible for cleaning up both these and incomplete builds.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.rows import Tables
from starloom.storage.files import Journal, list_names, rename
from starloom.storage.sinks import serialize_schemas, read_tables_with_schemas
from starloom.storage.workspace import work_scope

log = logging.getLogger(__name__)


class Releases:
    """Track runs and publish their tables under ``root``. Supports one run at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._journal = Journal(spark, f"{root}/refreshes")

    def last_run(self) -> dict:
        """Return the latest journal entry regardless of ``state``, or an empty dict if there is none."""
        return self._journal.last()

    def last_release(self) -> dict:
        """Return the entry of the latest ``complete`` run, or an empty dict if there is none."""
        return next(
            (
                entry
                for entry in self._journal.latest_first()
                if entry["state"] == "complete"
            ),
            {},
        )

    @contextmanager
    def building(self, run_id: str) -> Iterator[str]:
        """Record the run as ``running`` and yield its build directory. On error, record it as ``failed``."""
        self._journal.add({"run_id": run_id, "state": "running"})
        try:
            with work_scope(self.spark):
                yield self._build_folder(run_id)
        except Exception as error:
            log.error("Run %s of %s failed: %s", run_id, self.root, error)
            self._journal.add(
                {"run_id": run_id, "state": "failed", "error": str(error)}
            )
            raise

    def release(
        self, run_id: str, built_tables: Tables, **metadata
    ) -> dict[str, DataFrame]:
        """Publish a run's tables as the current release and read them back."""
        self._journal.add(
            {
                "run_id": run_id,
                "state": "complete",
                "tables": serialize_schemas(built_tables),
                **metadata,
            }
        )
        existing_names = list_names(self.spark, self.root)
        for name in built_tables:
            if name in existing_names:
                rename(
                    self.spark,
                    f"{self.root}/{name}",
                    f"{self.root}/_replaced/{run_id}/{name}",
                )
            rename(
                self.spark,
                f"{self._build_folder(run_id)}/{name}",
                f"{self.root}/{name}",
            )
        return self.read()

    def read(self) -> dict[str, DataFrame]:
        """Read the tables of the latest release, or return an empty dict if there is none."""
        entry, tables = self.last_release(), {}
        if entry:
            build_dir = self._build_folder(entry["run_id"])
            pending = list_names(self.spark, build_dir)
            for name, schema in entry["tables"].items():
                tables |= read_tables_with_schemas(
                    self.spark,
                    build_dir if name in pending else self.root,
                    {name: schema},
                )
        return tables

    def _build_folder(self, run_id: str) -> str:
        return f"{self.root}/_builds/{run_id}"
