"""Row selections that define a subset of a table, used both to recompute it and to overwrite it."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date

from cdcmart.functions.timestamps import date_literal
from cdcmart.operators.joins import order_join_keys, aggregate_by_key

# Maximum number of store IDs in an IN filter. Above this, a semi join selects the same rows.
MAX_LISTED_STORES = 1000


@dataclass(frozen=True)
class StoreSelection:
    """Selects the rows of the given stores."""

    store_ids: tuple[str, ...]

    def inside(self, df: DataFrame) -> DataFrame:
        return df.filter(col("store_id").isin(*self.store_ids))


@dataclass(frozen=True)
class DateRangeSelection:
    """Selects rows whose `time` column is dated `first` to `last` inclusive, plus nulls if `undated` is set."""

    time: str
    first: date
    last: date = date.max
    undated: bool = False

    def holds(self, day: Column) -> Column:
        """Build the filter predicate, where `day` is the date of the `time` column."""
        in_range = day.between(date_literal(self.first), date_literal(self.last))
        return in_range | day.isNull() if self.undated else in_range

    def inside(self, df: DataFrame) -> DataFrame:
        return df.filter(self.holds(to_date(self.time)))


@dataclass(frozen=True)
class KeySelection:
    """Selects rows with a null-safe semi join on all columns of `keys`. Keys should not be heavily duplicated."""

    keys: DataFrame

    def inside(self, df: DataFrame) -> DataFrame:
        keys_df = self.keys.toDF(*(f"_key_{column}" for column in self.keys.columns))
        join_conditions = [
            col(column).eqNullSafe(col(f"_key_{column}"))
            for column in order_join_keys(self.keys.columns)
        ]
        return df.join(keys_df, join_conditions, "left_semi")


Selection = StoreSelection | DateRangeSelection | KeySelection


def get_store_selection(
    df: DataFrame, max_listed: int = MAX_LISTED_STORES
) -> Selection:
    """Build a selection for the stores in `df`: a pushdown filter, or a semi join above `max_listed` stores."""
    stores_df = aggregate_by_key(df, ["store_id"])
    store_rows = stores_df.take(max_listed + 1)
    return (
        StoreSelection(tuple(row.store_id for row in store_rows))
        if len(store_rows) <= max_listed
        else KeySelection(stores_df)
    )


def get_date_range_selection(df: DataFrame, time_column: str) -> DateRangeSelection:
    """Build a selection from the earliest to the latest date in `time_column`, including nulls if `df` has any."""
    day = to_date(time_column)
    min_date, max_date, null_count = df.agg(
        F.min(day), F.max(day), count_if(day.isNull())
    ).first()
    return DateRangeSelection(
        time_column, min_date or date.max, max_date or date.min, null_count > 0
    )
