import json
from hashlib import md5

from tests.support.compare import collect_by_key, to_multiset, rows_of
from tests.support.feeds import (
    COST_TABLE,
    TICKET_LINE_TABLE,
    TAX_TABLE,
    TICKET_TABLE,
    INVENTORY_TABLE,
    february,
    make_line_payload,
    to_epoch_millis,
)


def get_event_payload(feed, key):
    return next(
        json.loads(event["record_data"])
        for event in feed.events
        if event["record_key"] == key
    )


def test_aggregates_tickets_by_hour_and_dimensions(feed, build):
    feed.sale("1", february(1, 9), 1, "C1")
    feed.sale("2", february(1, 10, 0), 2, "C1")
    feed.sale("3", february(1, 10, 59), 4, "C1")
    feed.event(
        TAX_TABLE, "1", {"ticket_id": "3", "ticketline_id": "L3", "tax_amount": 8}
    )
    columns = (
        "customer_visit_type",
        "customer_count",
        "ticket_count",
        "net_sales",
        "taxes",
        "gross_receipts",
    )
    assert collect_by_key(build("hourly_sales"), "hour_close", *columns) == {
        february(1, 9): ("new", 1, 1, 1, 0, 1),
        february(1, 10): ("returning", 1, 2, 6, 8, 14),
    }


def test_synth_key_excludes_ticket_source_and_is_null_if_any_part_is_null(feed, build):
    for source, customer_type in (
        ("till", "regular"),
        ("web", "regular"),
        ("phone", None),
    ):
        feed.sale(source, february(1, 9, 30), 1)
        updated_payload = get_event_payload(feed, source) | {
            "ticket_source": source,
            "customer_type": customer_type,
        }
        feed.event(TICKET_TABLE, source, updated_payload, february(2))
    expected_key = md5(
        b"O001|S0001|shop|2024-02-01 09:00:00.000|sale|false|walk_in|regular|false"
    ).hexdigest()
    assert collect_by_key(build("hourly_sales"), "ticket_source", "synth_key") == {
        "till": expected_key,
        "web": expected_key,
        "phone": None,
    }


def test_duplicate_header_id_fans_out_across_tax_and_cost_joins(feed, build):
    feed.sale("1", february(1, 9), 10)
    feed.event(
        TICKET_TABLE,
        "twin",
        get_event_payload(feed, "1") | {"dateClose": to_epoch_millis(february(1, 10))},
    )
    feed.event(
        TICKET_LINE_TABLE,
        "1",
        make_line_payload("1", 10, id="L1", unit_id="U1"),
        february(2),
    )
    feed.event(
        TAX_TABLE, "1", {"ticket_id": "1", "ticketline_id": "L1", "tax_amount": 1}
    )
    feed.event(INVENTORY_TABLE, "U1", {"invoice_line_id": "I1"})
    feed.event(COST_TABLE, "1", {"invoice_line_id": "I1", "base_cost": 3})
    metrics = rows_of(
        build("hourly_sales"), "ticket_count", "net_sales", "taxes", "base_cost"
    )
    assert metrics == to_multiset([(1, 40, 4, 12)] * 2)
