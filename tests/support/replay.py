"""A brute-force DuckDB reference implementation of the warehouse, used to verify a sequence of runs."""

from datetime import datetime

from cdcmart.jobs.sql import build_merge_run_ctes
from cdcmart.models.sql import TEMPLATES, model_sql, sources_as_of_sql
from cdcmart.plans.scope import Scope
from tests.support.compare import create_duckdb_connection


class ReferenceWarehouse:
    """Reference warehouse seeded by an initial load up to `cutoff`. Stored tables use the `earlier_` prefix."""

    def __init__(self, source_dir: str, cutoff: datetime) -> None:
        self._connection = create_duckdb_connection(source_dir)
        self._connection.execute("CREATE SCHEMA run")
        self._see_sources_before(cutoff)
        self._store({f"earlier_{name}": f"FROM {name}" for name in TEMPLATES})

    def run(self, scope_key: str, cutoff: datetime) -> None:
        scope = Scope.of(scope_key)
        self._see_sources_before(cutoff)
        if scope.kind in ("store", "org"):
            org_stores_sql = f"SELECT store_id FROM earlier_tenant_stores WHERE org_id = '{scope.org_id}'"
            stores_sql = org_stores_sql if scope.org_id else f"'{scope.store_ids[0]}'"
            replace_template = "FROM earlier_{0} WHERE store_id NOT IN ({1}) UNION ALL FROM {0} WHERE store_id IN ({1})"
            self._store(
                {
                    f"after_{name}": replace_template.format(name, stores_sql)
                    for name in TEMPLATES
                }
            )
        else:
            date_filter = (
                None
                if scope.kind == "full"
                else f"BETWEEN '{scope.date_from}' AND '{scope.date_to}'"
            )
            self._store(
                build_merge_run_ctes(date_filter, backfill=scope.kind == "range")
            )
        self._store({f"earlier_{name}": f"FROM after_{name}" for name in TEMPLATES})

    def read(self, name: str) -> list[tuple]:
        return self._connection.sql(f"FROM earlier_{name}").fetchall()

    def _see_sources_before(self, cutoff: datetime) -> None:
        """Shadow the source views with their rows before `cutoff`, then rebuild every model from those rows."""
        self._connection.execute("SET schema = 'main'")
        self._store(sources_as_of_sql(cutoff.isoformat(), "run."))
        self._connection.execute("SET schema = 'run'")
        self._store({name: model_sql(name) for name in TEMPLATES})

    def _store(self, statements: dict[str, str]) -> None:
        for name, statement in statements.items():
            self._connection.execute(f"CREATE OR REPLACE TABLE {name} AS {statement}")
