from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from cdcmart.sinks.folder import Folder
from cdcmart.sinks.table import Table, WriteConflictError
from cdcmart.sinks.upkeep import list_expired_files
from cdcmart.sinks.writes import append, merge, replace_all
from tests.support.compare import collect_by_key


@pytest.fixture
def stores(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), "store_id string, value int"
    )


@pytest.fixture
def table(spark, tmp_path, stores):
    return replace_all(Table.open(spark, str(tmp_path)), stores(a=1, b=2)).after


def values(rows):
    return collect_by_key(rows, "store_id", "value")


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path / "missing")).read()


def test_reads_are_snapshot_isolated(table, stores):
    snapshot_df = table.read()
    replace_all(table, stores(c=3))
    assert values(snapshot_df) == {"a": 1, "b": 2}
    assert values(table.newest().read()) == {"c": 3}


def test_failed_write_leaves_table_unchanged(table, stores):
    with pytest.raises(PySparkException):
        replace_all(table, stores(c=3, d=0).withColumn("value", 1 / col("value")))
    assert values(table.newest().read()) == {"a": 1, "b": 2}


def test_audit_receives_full_new_version_and_can_abort_commit(table, stores):
    def failing_audit(df):
        raise ValueError(sorted(values(df).items()))

    with pytest.raises(ValueError) as exc_info:
        merge(replace(table, audit=failing_audit), stores(b=3), ["store_id"])
    assert exc_info.value.args == ([("a", 1), ("b", 3)],)
    assert values(table.newest().read()) == {"a": 1, "b": 2}


def test_write_from_stale_version_raises_conflict(table, stores):
    append(table, stores(first=3))
    with pytest.raises(WriteConflictError):
        append(table, stores(second=4))
    assert values(table.newest().read()) == {"a": 1, "b": 2, "first": 3}


def test_exactly_one_concurrent_writer_creates_document(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    texts = [f"writer {i}" for i in range(8)]
    with ThreadPoolExecutor(len(texts)) as pool:
        for name in (f"versions/{i}" for i in range(20)):
            results = pool.map(folder.create_document, [name] * len(texts), texts)
            assert [text for text, created in zip(texts, results) if created] == [
                folder.read_document(name)
            ]


def test_read_changes_returns_removed_and_added_rows(table, stores):
    latest = append(merge(table, stores(b=3), ["store_id"]).after, stores(c=4)).after
    assert list(map(values, latest.read_changes(table.number))) == [
        {"b": 2},
        {"b": 3, "c": 4},
    ]


def test_files_expire_when_no_retained_version_references_them(table, stores):
    latest = merge(
        replace_all(table, stores(b=3)).after, stores(b=4), ["store_id"]
    ).after
    expired = [Path(file) for file in list_expired_files(latest, keep=2)]
    assert [file.name for file in expired] == sorted(
        Path(file).name for file in table.read().inputFiles()
    )
    assert all(file.exists() for file in expired)
    assert list_expired_files(latest, keep=3) == []


def test_orphan_files_from_write_conflict_expire_after_next_commit(table, stores):
    committed = append(table, stores(first=3)).after
    with pytest.raises(WriteConflictError):
        append(table, stores(second=4))
    assert list_expired_files(committed, keep=9) == []
    expired = list_expired_files(append(committed, stores(third=5)).after, keep=9)
    assert values(table.spark.read.parquet(*expired)) == {"second": 4}
