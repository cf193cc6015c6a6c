"""The warehouse directory, which holds the tables (one subdirectory per layer) and the run log."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cdcmart.models.catalog import MODELS
from cdcmart.models.rules import require_valid_rows
from cdcmart.sinks.folder import Folder
from cdcmart.sinks.layout import Layout
from cdcmart.sinks.scratch import new_scratch_path
from cdcmart.sinks.table import Table

RUN_LOG_SCHEMA = """
    run_id string, scope_key string, layer string, table_name string, strategy string, rows_before bigint,
    rows_staged bigint, rows_removed bigint, rows_after bigint, repeated_keys bigint, seconds double,
    run_finished boolean
"""


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables under `root`.

    `layout` sets the file size and sort order of all tables. `audit` is called with a table's name and
    rows before each new version is published, and can abort the write by raising an exception.
    """

    spark: SparkSession
    root: str
    layout: Layout = Layout()
    audit: Callable[[str, DataFrame], None] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Self:
        """Open the warehouse at `root`, or create a scratch warehouse if no root is given."""
        return cls(spark, root) if root else cls.fresh(spark)

    def table(self, name: str) -> Table:
        """Open the latest version of one of the sixteen model tables."""
        model = MODELS[name]
        audit = partial(self.audit, name) if self.audit else None
        layout = replace(
            self.layout, time=model.cluster_time, mark=model.freshness_column
        )
        return Table.open(
            self.spark, f"{self.root}/{model.layer}/{name}", layout, audit
        )

    def inputs_of(self, name: str) -> dict[str, Table]:
        """Open the latest versions of a silver or gold table's input tables."""
        return {
            input_name: self.table(input_name) for input_name in MODELS[name].inputs
        }

    def side_table(
        self,
        name: str,
        cluster_columns: tuple[str, ...] = ("store_id",),
        time: str | None = None,
    ) -> Table:
        """Open the latest version of an auxiliary table outside the three layers, with the given clustering."""
        return Table.open(
            self.spark,
            f"{self.root}/side/{name}",
            replace(self.layout, columns=cluster_columns, time=time),
        )

    def read(self, name: str, validate: bool = False) -> DataFrame:
        """Read a table's current snapshot. Later writes do not affect the result.

        With `validate`, raise `TableValidationError` if the table violates its declared schema or row rules.
        """
        df = self.table(name).read()
        if validate:
            require_valid_rows(name, df)
        return df

    def create_views(
        self, table_names: Iterable[str] = tuple(MODELS), validate: bool = False
    ) -> None:
        """Register each existing table's current snapshot as a temporary view of the same name."""
        for name in table_names:
            if self.table(name).exists:
                self.read(name, validate).createOrReplaceTempView(name)

    def log_run(self, run_id: str, entries: Iterable[dict], finished: bool) -> None:
        """Append a run's entries, one per written table, to the run log."""
        lines = (
            json.dumps({"run_id": run_id, "run_finished": finished, **entry})
            for entry in entries
        )
        Folder(self.spark, self.root).create_document(
            f"run_log/{run_id}", "\n".join(lines)
        )

    def last_run(self) -> list[dict]:
        """Return the entries of the most recently started run in the log, or an empty list if there is none."""
        folder = Folder(self.spark, self.root)
        run_id = folder.last_entry("run_log")
        return (
            [
                json.loads(line)
                for line in folder.read_document(f"run_log/{run_id}").splitlines()
            ]
            if run_id
            else []
        )

    def run_log(self) -> DataFrame:
        """Read the run log, with one row per run and written table. Run IDs sort chronologically."""
        return self.spark.read.schema(RUN_LOG_SCHEMA).json(
            f"{self.root}/run_log", recursiveFileLookup=True
        )
