import pytest
from pyspark.sql.functions import col, lit, to_date

from cdcmart.models.catalog import MODELS
from cdcmart.models.rules import (
    MAX_ERROR_ROWS,
    TableValidationError,
    validate_unique_keys,
    validate,
)
from cdcmart.plans.warehouse import Warehouse
from cdcmart.quality.row_rules import check_row_rules, validated_reads
from cdcmart.sinks.writes import replace_all
from tests.support.compare import collect_by_key, to_multiset, rows_of
from tests.support.feeds import COST_TABLE, INVENTORY_TABLE, february


def test_failed_columns_are_listed_once_in_order(feed, build):
    feed.sale("1", february(1), 5)
    overrides = {
        "ticket_count": lit(-1).cast("bigint"),
        "customer_visit_type": lit("New"),
        "ticket_type": lit(""),
    }
    report_df = (
        build("hourly_sales")
        .withColumns(overrides)
        .withColumnRenamed("org_id", "ORG_ID")
    )
    failures_df = validate("hourly_sales", report_df)
    assert rows_of(failures_df, "failed_columns") == to_multiset(
        [("customer_visit_type,ticket_count",)]
    )


def test_strict_validation_raises_and_truncates_error_rows(loaded):
    with pytest.raises(TableValidationError, match="and more$") as exc_info:
        validate("hourly_sales", loaded.read("hourly_sales"), strict=True)
    assert str(exc_info.value).count("failed_columns") == MAX_ERROR_ROWS


def test_type_mismatch_fails_on_empty_dataframe(loaded):
    wrong_type_df = (
        loaded.read("tenant_stores")
        .withColumn("sync_date", to_date("sync_date"))
        .limit(0)
    )
    with pytest.raises(TableValidationError, match="sync_date"):
        validate("tenant_stores", wrong_type_df)


def test_unique_key_validation_rejects_only_duplicate_keys(loaded):
    validate_unique_keys("base_pos_ticket", loaded.read("base_pos_ticket"))
    with pytest.raises(TableValidationError, match="invoice_line has repeated keys"):
        validate_unique_keys("invoice_line", loaded.read("invoice_line"))


def test_stored_type_mismatch_fails_row_rules_and_validated_read(spark, loaded):
    warehouse = Warehouse.fresh(spark)
    name = "ticket_sales"
    replace_all(
        warehouse.table(name),
        loaded.read(name).withColumn("net_sales", col("net_sales").cast("double")),
    )
    with pytest.raises(TableValidationError, match="net_sales"):
        check_row_rules(ticket_sales=warehouse.read(name))
    with pytest.raises(TableValidationError, match="net_sales"):
        warehouse.read(name, validate=True)


def test_rejected_read_returns_no_rows_and_does_not_block_other_tables(
    spark, feed, tmp_path
):
    feed.sale("1", february(1), 5)
    feed.event(INVENTORY_TABLE, "unsold", {"invoice_line_id": "I1"})
    feed.event(COST_TABLE, "1", {"invoice_line_id": "I1"})
    results_df = validated_reads(spark, feed.write(tmp_path))
    empty_table_patterns = ("tax", "first_tx_timestamp", "daily")
    expected = {
        name: (
            True,
            0,
            0 if any(pattern in name for pattern in empty_table_patterns) else 1,
        )
        for name in MODELS
    }
    expected["invoice_fact"] = (False, 1, 0)
    assert (
        collect_by_key(
            results_df, "table_name", "accepted", "bad_rows", "rows_delivered"
        )
        == expected
    )
