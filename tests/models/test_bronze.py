from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import collect_by_key, to_multiset, rows_of
from tests.support.feeds import (
    TICKET_LINE_TABLE,
    TICKET_TABLE,
    INVENTORY_TABLE,
    february,
    make_line_payload,
)


def test_keeps_only_records_whose_latest_event_is_live(feed, build):
    for key in ("updated", "deleted", "flagged", "revived"):
        feed.event(INVENTORY_TABLE, key, {"quantity_on_hand": 1}, february(1))
    feed.event(
        INVENTORY_TABLE,
        "updated",
        {"quantity_on_hand": -2},
        february(2),
        debezium_op="u",
    )
    feed.delete(INVENTORY_TABLE, "deleted", february(2))
    feed.event(INVENTORY_TABLE, "flagged", {}, february(2), deleted=True)
    feed.delete(INVENTORY_TABLE, "revived", february(2))
    feed.event(INVENTORY_TABLE, "revived", None, february(3))
    assert collect_by_key(
        build("base_inventory"), "inventory_id", "quantity_on_hand"
    ) == {"updated": -2, "revived": None}


def test_record_keys_are_scoped_by_store_and_table(feed, build):
    feed.event(TICKET_TABLE, "1", {"id": "ours"})
    feed.event(TICKET_TABLE, "1", {"id": "theirs"}, store_id="S0002")
    feed.delete(TICKET_LINE_TABLE, "1", february(2))
    assert collect_by_key(build("base_pos_ticket"), "store_id", "id") == {
        "S0001": "ours",
        "S0002": "theirs",
    }


def test_line_total_is_unrounded_product_of_rounded_factors(feed, build):
    feed.event(
        TICKET_LINE_TABLE, "weighed", make_line_payload("1", 0.00015, amount=0.33335)
    )
    feed.event(TICKET_LINE_TABLE, "unpriced", {"amount": 2})
    totals = collect_by_key(build("base_pos_ticketline"), "ticketline_id", "line_total")
    assert totals == {"weighed": Decimal("0.00006668"), "unpriced": None}


def test_invalid_value_raises_only_when_event_is_latest_and_live(feed, build):
    feed.event(TICKET_TABLE, "corrected", {"subtotal": "unavailable"}, february(1))
    feed.event(TICKET_TABLE, "corrected", {"subtotal": 5}, february(2))
    feed.event(TICKET_TABLE, "voided", {"subtotal": "unavailable"}, deleted=True)
    assert collect_by_key(build("base_pos_ticket"), "ticket_id", "subtotal") == {
        "corrected": 5
    }

    feed.event(TICKET_TABLE, "corrected", {"subtotal": "unavailable"}, february(3))
    with pytest.raises(
        PySparkException,
        match="cannot read subtotal of record corrected of store S0001",
    ):
        build("base_pos_ticket").collect()


def test_store_uses_max_id_per_source_or_null_when_missing(feed, build):
    internal_ids_json = '[{"source": "storeUrl", "sourceId": 9}, {"source": "storeUrl", "sourceId": "10"}, {"source": "storeUrl"}]'
    feed.store("listed", internal_ids=internal_ids_json)
    feed.store(
        "misspelt", internal_ids='[{"source": "storeurl", "sourceId": "x"}, 1, null]'
    )
    feed.store("cut off", internal_ids=internal_ids_json[:-1])
    actual = collect_by_key(build("tenant_stores"), "store_id", "store_url")
    assert actual == {"S0001": None, "listed": "9", "misspelt": None, "cut off": None}


def test_timestamp_ties_are_broken_by_column_values(feed, build):
    feed.store("S0001", name=None)
    feed.store("S0001", name="shop")
    feed.store("closed", __deleted=True)
    feed.store("closed", __deleted=False)
    for name in ("b", None, "B"):
        feed.organisation("O001", name)
    assert rows_of(
        build("tenant_stores"), "store_id", "store_name", "org_name"
    ) == to_multiset([("S0001", "shop", "b")])
