"""Test reports and data quality checks on a small synthetic feed against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from cdcmart.analyses import run_analysis
from cdcmart.plans.replay import run_initial_load
from cdcmart.sources.feed import Sources
from tests.support.compare import to_multiset, rows_of
from tests.support.feeds import (
    COST_TABLE,
    TICKET_LINE_TABLE,
    TAX_TABLE,
    TICKET_TABLE,
    INVENTORY_TABLE,
    Feed,
    february,
    make_line_payload,
    to_epoch_millis,
)

MONDAY = date(2024, 2, 5)
NEXT_TUESDAY = date(2024, 2, 13)


def build_example_feed() -> Feed:
    feed = Feed()
    feed.store("S0001")
    ticket_a = {
        "id": "A",
        "dateClose": to_epoch_millis(february(5)),
        "hints_customer_id": "C1",
        "subtotal": 30,
        "tax_total": 9,
    }
    feed.event(TICKET_TABLE, "A", ticket_a | {"total_price": 1}, february(4))
    feed.event(TICKET_TABLE, "A", ticket_a | {"total_price": 2}, february(5))
    feed.event(
        TICKET_LINE_TABLE,
        "a1",
        make_line_payload(
            "A", 10, id="L1", product_id="tea", amount=2, cost_per_unit=3, unit_id="U1"
        ),
    )
    feed.event(
        TICKET_LINE_TABLE,
        "a2",
        make_line_payload(
            "A", 10, id="L2", product_id="jam", description="Free SAMPLE"
        ),
    )
    # Edge cases: the payload id is a float and differs from the record key, and the note resembles a long number.
    ticket_b = {
        "id": 7.0,
        "dateClose": to_epoch_millis(february(13)),
        "hints_customer_id": "C1",
        "note": "ref 20240229.pdf",
    }
    feed.event(TICKET_TABLE, "B", ticket_b, february(13))
    feed.event(
        TICKET_LINE_TABLE,
        "b1",
        make_line_payload(7.0, 20, id="L3", product_id="bun", discount_amount=5),
    )
    feed.event(TICKET_TABLE, "voided", {"id": "V"}, february(6))
    feed.delete(TICKET_TABLE, "voided", february(7))
    feed.event(TICKET_LINE_TABLE, "v1", make_line_payload("V", 100))
    feed.event(TICKET_TABLE, "broken", '{"id":1},null] junk', store_id="S0404")

    tax_payload = {
        "ticket_id": "A",
        "tax_name": "VAT",
        "tax_rate": 0.25,
        "is_excise": False,
    }
    for key, line_id, amount in (("t1", "L1", 5), ("t2", "L2", -1), ("t3", "gone", 7)):
        feed.event(
            TAX_TABLE,
            key,
            tax_payload | {"ticketline_id": line_id, "tax_amount": amount},
        )
    feed.event(COST_TABLE, "c1", {"invoice_line_id": "I1", "cost_with_excise": 6})
    feed.event(COST_TABLE, "c2", {"invoice_line_id": "I2", "cost_with_excise": 8})
    for event in feed.events:
        event["load_date"] = february(14)
    for filename, day, row_numbers in (
        ("units.json", 2, (1, 1, 4)),
        ("again.json", 3, (1,)),
    ):
        for row_number in row_numbers:
            payload = (
                {"invoice_line_id": "I1"}
                if day == 3
                else {"quantity_on_hand": "many"} if row_number == 4 else None
            )
            file_metadata = {
                "filename": filename,
                "file_row_number": row_number,
                "file_content_key": "units",
            }
            feed.event(INVENTORY_TABLE, "U1", payload, february(day), **file_metadata)
    return feed


# Maps each analysis to the columns to compare, followed by the expected rows.
EXPECTED = {
    "sales_rollup": (
        "level org_id store_id sale_date ticket_count customer_count units_sold gross_sales net_sales",
        ("day", "O001", "S0001", MONDAY, 1, 1, 3, 30, 30),
        ("day", "O001", "S0001", NEXT_TUESDAY, 1, 1, 1, 20, 15),
        ("store", "O001", "S0001", None, 2, 1, 4, 50, 45),
        ("org", "O001", None, None, 2, 1, 4, 50, 45),
        ("total", None, None, None, 2, 1, 4, 50, 45),
    ),
    "top_products": (
        "org_id sales_rank product_id units_sold gross_sales line_cost store_count",
        ("O001", 1, "bun", 1, 20, 0, 1),
        ("O001", 2, "tea", 2, 20, 6, 1),
    ),
    "tax_liability": (
        "tax_month tax_name tax_rate entry_count ticket_count collected refunded net_tax",
        (date(2024, 2, 1), "VAT", Decimal("0.25"), 2, 1, 5, -1, 4),
    ),
    "customer_cohorts": (
        "cohort_week weeks_since ticket_count active_customers cohort_size retention",
        (MONDAY, 0, 1, 1, 1, 1.0),
        (MONDAY, 1, 1, 1, 1, 1.0),
    ),
    "orphan_records": (
        "table_name record_key reason",
        ("base_pos_ticket", "broken", "no_store"),
        ("base_pos_ticketline", "v1", "no_ticket"),
        ("base_pos_ticketline_tax_log", "t3", "no_line"),
        ("base_invoice_line_cost", "c2", "no_inventory"),
    ),
    "header_line_reconciliation": (
        "ticket_id measure header_amount detail_amount difference",
        ("A", "tax_total", 9, 11, -2),
    ),
    "layer_totals_reconciliation": (
        "store_id measure bronze_total silver_total gold_total balanced",
        ("S0001", "gross_sales", 150, 50, 50, False),
        ("S0001", "taxes", 11, 4, 4, False),
        ("S0001", "cost_with_excise", 14, 6, 6, False),
    ),
    "customer_count_crosscheck": (
        "sale_date daily_count report_max report_sum status",
        (MONDAY, 1, 1, 1, "ok"),
        (NEXT_TUESDAY, 1, 1, 1, "ok"),
    ),
    "stage_file_audit": (
        "filename row_count line_count missing_lines is_reload",
        ("made-up.json", 15, 15, 0, False),
        ("units.json", 3, 2, 2, False),
        ("again.json", 1, 1, 0, True),
    ),
    "ticket_history": (
        "ticket_id valid_from valid_to ended_by_delete total_price",
        ("A", february(4), february(5), False, 1),
        ("A", february(5), None, False, 2),
        ("B", february(13), None, False, None),
        ("voided", february(6), february(7), True, None),
        ("broken", february(1), None, False, None),
    ),
    "payload_quarantine": (
        "record_key column_name reason",
        ("broken", "record_data", "bad_json"),
        ("U1", "record_data", "no_payload"),
        ("U1", "quantity_on_hand", "bad_value"),
    ),
    "misattributed_visits": (
        "ticket_id id own_visit_type reported_visit_type",
        ("B", "7.0", "returning", "walk_in"),
    ),
}


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return build_example_feed().write(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="module")
def warehouse(spark, source_dir):
    return run_initial_load(Sources.open(spark, source_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_returns_expected_rows(warehouse, source_dir, name):
    columns, *expected_rows = EXPECTED[name]
    assert rows_of(
        run_analysis(name, warehouse, source_dir), *columns.split()
    ) == to_multiset(expected_rows)


def test_only_hourly_sales_fails_row_rules_when_ticket_type_is_missing(
    warehouse, source_dir
):
    failed_checks_df = run_analysis("row_rule_checks", warehouse, source_dir).filter(
        "failed_count > 0"
    )
    columns = ("synth_key", "ticket_type", "revenue_source", "customer_type")
    expected_rows = [("hourly_sales", column, "not_null", 2, 2) for column in columns]
    assert rows_of(failed_checks_df) == to_multiset(expected_rows)


def test_store_with_unapplied_changes_is_queued_for_repair(warehouse, tmp_path):
    feed = build_example_feed()
    feed.delete(COST_TABLE, "c2", february(20))
    feed.event(COST_TABLE, "c1", {}, february(20))
    feed.event(COST_TABLE, "c3", {}, february(20))
    queue_df = run_analysis("store_repair_queue", warehouse, feed.write(tmp_path))
    assert rows_of(queue_df) == to_multiset([("S0001", "store:S0001", 1, 1, 1, 21)])


def test_json_number_that_overflows_double_is_profiled_as_number(
    warehouse, feed, tmp_path
):
    feed.event(TICKET_TABLE, "1", '{"huge": 1e400, "word": "Infinity"}')
    profile_df = run_analysis("payload_field_profile", warehouse, feed.write(tmp_path))
    assert rows_of(profile_df, "field_name", "json_type") == to_multiset(
        [("huge", "number"), ("word", "string")]
    )
