"""Scope keys, which define the part of the warehouse that a run recomputes.

    incr:DATE      DATE and the two days before it
    daily:DATE     DATE and the thirty days before it
    range:DATE:N   DATE and the N days before it
    store:ID       the full history of one store
    org:ID         the full history of an organisation's stores
    full           all data

Keys are case-sensitive, and whitespace is not trimmed.
"""

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    get,
    isnotnull,
    lit,
    split,
    when,
)

from cdcmart.functions.columns import look_up
from cdcmart.operators.selections import DateRangeSelection

# Write strategy for each scope kind.
STRATEGIES = {
    "incr": "merge",
    "daily": "merge",
    "range": "merge",
    "store": "delete_insert",
    "org": "delete_insert",
    "full": "truncate_insert",
}

# Number of days that each scheduled run's window extends before its scope date.
WINDOW_DAYS = {"incr": 2, "daily": 30}

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SCOPE_KEY_PATTERN = f"(?s:full|(?:incr|daily):{_DATE_PATTERN}|range:{_DATE_PATTERN}:-?[0-9]{{1,5}}|(?:store|org):.+)"


class InvalidScope(ValueError):
    """Raised when a scope key is malformed or contains an invalid date."""


@dataclass(frozen=True)
class Scope:
    """The data that a run processes. `key` identifies the scope in the run log."""

    key: str
    kind: str
    date_from: date | None = None
    date_to: date | None = None
    store_ids: tuple[str, ...] = ()
    org_id: str | None = None
    lookback: timedelta | None = None

    @classmethod
    def of(cls, key: str | None) -> Self:
        """Parse a scope key, raising `InvalidScope` if it is invalid."""
        if key is None or not re.fullmatch(_SCOPE_KEY_PATTERN, key):
            raise InvalidScope(f"{key!r} is not a scope key")
        kind, _, argument = key.partition(":")
        if kind == "full":
            return cls(key, kind)
        if kind == "store":
            return cls(key, kind, store_ids=(argument,))
        if kind == "org":
            return cls(key, kind, org_id=argument)
        date_str, _, days_back = argument.partition(":")
        try:
            end_date = date.fromisoformat(date_str)
        except ValueError as error:
            raise InvalidScope(f"{key!r} names a day that does not exist") from error
        start_ordinal = end_date.toordinal() - (
            int(days_back) if days_back else WINDOW_DAYS[kind]
        )
        return cls(
            key,
            kind,
            date.fromordinal(min(max(start_ordinal, 1), date.max.toordinal())),
            end_date,
        )

    @classmethod
    def of_stores(cls, *store_ids: str) -> Self:
        """Create a scope covering the full history of the given stores."""
        return cls(f"stores {' '.join(store_ids)}", "store", store_ids=store_ids)

    @classmethod
    def looking_back(cls, days: int = 1) -> Self:
        """Create a scope with no fixed date: each table looks back `days` from its own latest row."""
        return cls(f"lookback {days}", "lookback", lookback=timedelta(days=days))

    @property
    def follows_watermark(self) -> bool:
        """Whether bronze loads incrementally from its watermark, as opposed to a backfill or repair."""
        return self.kind in ("incr", "daily", "full", "lookback")

    def window(self, time_column: str) -> DateRangeSelection:
        """Return a selection of the rows whose `time_column` falls within this scope's date range."""
        return DateRangeSelection(time_column, self.date_from, self.date_to)


def resolve_scope_key(key: str, time_zone: str | None, start_time: datetime) -> str:
    """Append the date of `start_time` in `time_zone` to a bare `incr` or `daily` key.

    `start_time` must be timezone-aware. Other keys are returned unchanged.
    """
    return (
        f"{key}:{start_time.astimezone(ZoneInfo(time_zone)).date()}"
        if time_zone and key in WINDOW_DAYS
        else key
    )


def with_scopes(run_requests: DataFrame) -> DataFrame:
    """Parse each request's `partition_key` into scope columns, using the same rules as `Scope.of`.

    Adds `kind`, `strategy`, `date_from`, `date_to`, `store_id` and `org_id`. For an invalid key,
    `strategy` is 'invalid' and the other columns are null.
    """
    key, kind = col("partition_key"), col("kind")
    parts = split(key, ":")
    argument = get(split(key, ":", limit=2), 1)
    is_date_scope = look_up(kind, STRATEGIES) == "merge"
    days_back = coalesce(look_up(kind, WINDOW_DAYS), get(parts, 2).try_cast("int"))
    return (
        run_requests.withColumn(
            "kind", when(key.rlike(rf"\A{_SCOPE_KEY_PATTERN}\z"), get(parts, 0))
        )
        .withColumn("date_to", when(is_date_scope, get(parts, 1).try_cast("date")))
        .withColumn("kind", when(~is_date_scope | isnotnull("date_to"), kind))
        .withColumns(
            {
                "strategy": coalesce(look_up(kind, STRATEGIES), lit("invalid")),
                "date_from": date_sub("date_to", days_back),
                "store_id": when(kind == "store", argument),
                "org_id": when(kind == "org", argument),
            }
        )
    )
