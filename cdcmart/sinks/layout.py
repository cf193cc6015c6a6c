"""Parquet file layout that enables data skipping for reads filtered by store or date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, xxhash64

from cdcmart.functions.columns import ColumnOrName

# Sorted files support page-level skipping. Parquet's default pages hold 10x as many rows, spanning many more stores.
_ROWS_PER_PAGE = 2000


def day_column_name(time_col: str, data_type: str) -> str:
    """Return the name of the stored column used to filter `time_col` by date.

    Spark can skip Parquet row groups and pages on date filters, but not on `timestamp_ntz` filters, so each
    such column is stored with a derived date column. These derived columns are hidden from table readers.
    """
    return f"_day_of_{time_col}" if data_type == "timestamp_ntz" else time_col


@dataclass(frozen=True)
class Layout:
    """A file layout that clusters rows by sorting each file on `columns` and the date of `time`.

    By default, rows are written without a shuffle. `ordered` range-partitions them so adjacent keys share files,
    at the cost of a sampling pass and a shuffle. Each write records the high-water mark of the `mark` column.
    If `compression` is None, the session's codec is used.
    """

    columns: tuple[ColumnOrName, ...] = ("store_id",)
    time: str | None = None
    ordered: bool = False
    rows_per_file: int = 2_000_000
    mark: str | None = None
    compression: str | None = "zstd"

    @property
    def write_options(self) -> dict[str, int | str]:
        """Options for the Parquet writer."""
        size_options = {
            "maxRecordsPerFile": self.rows_per_file,
            "parquet.page.row.count.limit": _ROWS_PER_PAGE,
        }
        return (
            size_options | {"compression": self.compression}
            if self.compression
            else size_options
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the derived date columns, range-partition if `ordered`, and sort within partitions for writing."""
        day_cols = {
            name: day_column_name(name, data_type) for name, data_type in df.dtypes
        }
        with_days_df = df.withColumns(
            {
                day_col: to_date(name)
                for name, day_col in day_cols.items()
                if day_col != name
            }
        )
        sort_keys = [*self.columns, day_cols[self.time]] if self.time else self.columns
        if self.ordered:
            # Salt with a row hash so a skewed key that is too large for one task can span multiple partitions.
            return with_days_df.repartitionByRange(
                *sort_keys, xxhash64(*df.columns)
            ).sortWithinPartitions(*sort_keys)
        return with_days_df.sortWithinPartitions(*sort_keys)
