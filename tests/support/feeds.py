"""Helpers for building source tables row by row. All IDs, names and amounts are synthetic test data."""

import json
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cdcmart.functions.timestamps import EPOCH
from cdcmart.sources.feed import SCHEMAS

TICKET_TABLE = "posper_ticket"
TICKET_LINE_TABLE = "posper_ticketline"
TAX_TABLE = "crm_area_tax_ticketline_log"
INVENTORY_TABLE = "tz_inventory"
COST_TABLE = "tz_invoice_line_cost"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def february(day: int, hour: int = 12, minute: int = 0) -> datetime:
    """Return a timestamp in February 2024. Days below 1 fall in January."""
    return datetime(2024, 2, 1) + timedelta(days=day - 1, hours=hour, minutes=minute)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


@dataclass
class Feed:
    """In-memory test data builder for the four source tables."""

    tables: dict[str, list[dict]] = field(
        default_factory=lambda: {name: [] for name in SCHEMAS}
    )

    @classmethod
    def read(cls, source_dir: str) -> "Feed":
        return cls(
            {
                name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
                for name in SCHEMAS
            }
        )

    @property
    def events(self) -> list[dict]:
        return self.tables["pos_staging"]

    def event(
        self,
        table: str,
        key: str,
        payload: dict | str | None,
        at: datetime = february(1),
        **columns,
    ) -> dict:
        """Add a CDC create event for store S0001, loaded an hour after `at`. `columns` overrides the defaults."""
        row = {
            "store_id": "S0001",
            "database_name": "pos",
            "table_name": table,
            "sync_date": at,
            "process_date": datetime(at.year, at.month, at.day),
            "load_date": at + timedelta(hours=1),
            "debezium_op": "c",
            "deleted": False,
            "record_key": key,
            "record_data": (
                json.dumps(payload) if isinstance(payload, dict) else payload
            ),
            "filename": "made-up.json",
            "file_row_number": len(self.events) + 1,
            "file_content_key": "made-up",
            "file_last_modified": at,
        } | columns
        self.events.append(row)
        return row

    def delete(self, table: str, key: str, at: datetime, **columns) -> dict:
        return self.event(table, key, None, at, debezium_op="d", **columns)

    def sale(
        self,
        key: str,
        closed_at: datetime,
        price: float,
        customer_id: str | None = None,
        **columns,
    ) -> None:
        """Add events for a ticket and its single line, both captured at `closed_at`."""
        header = {
            "id": key,
            "dateClose": to_epoch_millis(closed_at),
            "hints_customer_id": customer_id,
        }
        dimensions = {
            "ticket_type": "sale",
            "revenue_source": "shop",
            "ticket_source": "till",
            "customer_type": "regular",
        }
        self.event(TICKET_TABLE, key, header | dimensions, closed_at, **columns)
        self.event(
            TICKET_LINE_TABLE,
            key,
            make_line_payload(key, price, id=f"L{key}"),
            closed_at,
            **columns,
        )

    def store(
        self,
        store_id: str,
        org_id: str | None = "O001",
        at: datetime = datetime(2023, 1, 1),
        **columns,
    ) -> None:
        row = {
            "id": store_id,
            "organization_id": org_id,
            "name": "Shop",
            "analyticsid": "A1",
        }
        self.tables["platform_organization_entity"].append(
            row | {"__source_ts_ms": to_epoch_millis(at)} | columns
        )

    def organisation(
        self, org_id: str, name: str | None, at: datetime = datetime(2023, 1, 1)
    ) -> None:
        row = {"id": org_id, "name": name, "__source_ts_ms": to_epoch_millis(at)}
        self.tables["platform_organization_organization"].append(row)

    def request(self, key: str | None, at: datetime = february(1)) -> None:
        requests = self.tables["run_requests"]
        requests.append(
            {"request_id": len(requests) + 1, "requested_at": at, "partition_key": key}
        )

    def write(self, source_dir: Path) -> str:
        """Write the source tables. The staging table is a directory that `write_staging_file` can append to."""
        write_staging_file(self.events, source_dir)
        return self.write_all_but_events(source_dir)

    def write_all_but_events(self, source_dir: Path) -> str:
        for name in SCHEMAS.keys() - {"pos_staging"}:
            pq.write_table(
                _to_arrow_table(name, self.tables[name]), source_dir / f"{name}.parquet"
            )
        return str(source_dir)


def make_line_payload(ticket_id: str, price: float, **fields) -> dict:
    """Build a ticket line payload for the sale of one unit."""
    amounts = {
        "amount": 1,
        "priceSell": price,
        "discount_amount": 0,
        "return_amount": 0,
    }
    return {"ticket_ticketline": ticket_id} | amounts | fields


def write_staging_file(events: list[dict], source_dir: Path) -> None:
    """Atomically add a file to the staging table in `source_dir`, so a running stream never reads a partial file."""
    staging_dir = source_dir / "pos_staging.parquet"
    staging_dir.mkdir(parents=True, exist_ok=True)
    temp_file = staging_dir / "_unfinished"
    pq.write_table(_to_arrow_table("pos_staging", events), temp_file)
    temp_file.rename(staging_dir / f"{len(list(staging_dir.iterdir())):05d}.parquet")


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )
