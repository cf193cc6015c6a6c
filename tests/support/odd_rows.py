"""Generate random source rows covering feed edge cases. All are synthetic, and some are intentionally malformed.

IDs and timestamps have low cardinality, so ties, ID collisions, orphan records and join fan-out are common.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support.feeds import (
    COST_TABLE,
    TICKET_LINE_TABLE,
    TAX_TABLE,
    TICKET_TABLE,
    INVENTORY_TABLE,
    Feed,
    february,
    to_epoch_millis,
)

_STORE_IDS = (
    "S0001",
    "S0001",
    "S0002",
    "S0005",
    "moved",
    "closed",
    "joined",
    "it's unregistered",
    "",
)
_DAYS = (-29, -10, -1, 1, 9, 19, 20, 23, 26, 26, 27, 27, 28, 28, 29)
_MALFORMED_PAYLOADS = (
    None,
    "",
    "{}",
    "null",
    "[1]",
    '"text"',
    '{"id": "1", "amo',
    '{"id": "1"} and more',
)
_RAW_REQUEST_KEYS = (
    *(
        None,
        "",
        "FULL",
        " full",
        "full\n",
        "incr:",
        "incr:2024-02-30",
        "incr:2024-2-3",
        "daily:2024-02-29:1",
    ),
    *(
        "range:2024-02-20",
        "range:2024-02-20:-3",
        "range:2024-02-20:99999",
        "range:2024-02-20:100000",
    ),
    *(
        "store:",
        "store: ",
        "store:a:b",
        "store:moved",
        "org:O002",
        "org:nobody",
        "year:2024",
    ),
)

# Values that the schema allows but that are not expected in a healthy feed.
_EXTREME_VALUES = {
    "sync_date": (
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2031, 3, 9, 2, 30),
    ),
    "process_date": (february(26, 23, 59), datetime(1500, 3, 1), datetime(2031, 1, 1)),
    "load_date": (datetime(1999, 12, 31), february(28, 0)),
    "debezium_op": ("D", "", "t"),
    "record_key": ("", "\uffff", "\U0001f600"),
    "filename": ("", "\uffff", "\U0001f600"),
}


def add_edge_case_rows(feed: Feed, seed: int, events: int = 1500) -> Feed:
    """Add edge-case events, stores, organisations and requests to `feed`."""
    rng = Random(seed)
    for _ in range(events):
        _add_random_event(feed, rng)
    _add_stores(feed)
    for key in _RAW_REQUEST_KEYS:
        feed.request(key)
    rng.shuffle(feed.events)
    return feed


def _add_random_event(feed: Feed, rng: Random) -> None:
    table = rng.choice(
        (
            TICKET_TABLE,
            TICKET_TABLE,
            TICKET_LINE_TABLE,
            TICKET_LINE_TABLE,
            TICKET_LINE_TABLE,
            TAX_TABLE,
            TAX_TABLE,
            INVENTORY_TABLE,
            COST_TABLE,
            "pos_payment",
        )
    )
    event_time = february(rng.choice(_DAYS), rng.choice((0, 3, 20)))
    load_delay = timedelta(hours=rng.choice((0, 1, 1, 1, 3, 4, 80, 800)))
    overrides = {
        "store_id": rng.choice(_STORE_IDS),
        "load_date": min(event_time + load_delay, february(29, 23)),
        "debezium_op": rng.choices(("c", "u", "r", "d", None), (8, 8, 1, 2, 1))[0],
        "deleted": rng.choices((False, None, True), (14, 4, 1))[0],
        "filename": rng.choice(("a.json", "B.json", "é.json")),
        "file_content_key": f"content-{rng.randrange(150)}",
    }
    overrides |= {
        column: None
        for column in ("sync_date", "process_date", "database_name")
        if rng.random() < 0.04
    }
    overrides |= {
        column: rng.choice(values)
        for column, values in _EXTREME_VALUES.items()
        if rng.random() < 0.03
    }
    if rng.random() < 0.03:
        overrides["file_row_number"] = -len(feed.events)
    payload = json.dumps(
        {
            name: value
            for name, value in _generate_payload_fields(table, rng).items()
            if rng.random() > 0.04
        }
    )
    if rng.random() < 0.05:
        payload = rng.choice(_MALFORMED_PAYLOADS)
    elif overrides["deleted"]:
        payload = json.dumps(
            {
                "amount": "unavailable",
                "subtotal": 1e20,
                "is_excise": "yes",
                "base_cost": [1],
            }
        )
    key = str(rng.randrange(24 if table in (TICKET_LINE_TABLE, TAX_TABLE) else 12))
    event = feed.event(table, key, payload, event_time, **overrides)
    feed.events.extend([event] * rng.choices((0, 1, 2), (18, 1, 1))[0])


def _generate_payload_fields(table: str, rng: Random) -> dict:
    def pick(*values):
        return rng.choice(values)

    def generate_id(prefix: str = "", cardinality: int = 12):
        number = rng.randrange(cardinality)
        return pick(f"{prefix}{number}", f"{prefix}{number}" if prefix else number)

    def generate_amounts(*field_names: str) -> dict:
        typical_amounts = (
            rng.randrange(-500, 9000) / 100 for _ in range(9 * len(field_names))
        )
        return {
            name: pick(
                None,
                0,
                "2.5",
                1.00005,
                -7.12345,
                *(next(typical_amounts) for _ in range(9)),
            )
            for name in field_names
        }

    closed_at_ms = to_epoch_millis(
        february(rng.choice(_DAYS), pick(0, 10), pick(0, 59))
        + timedelta(days=pick(*[0] * 15, -366))
    )
    product_fields = {
        "product_id": generate_id("P", 14),
        "batch_id": pick(None, generate_id("B", 6), generate_id("IL", 6)),
    }
    return {
        TICKET_TABLE: {
            "id": generate_id(),
            pick("dateClose", "dateclose", "DATECLOSE"): pick(
                closed_at_ms, closed_at_ms, str(closed_at_ms), None
            ),
            "dateOpen": closed_at_ms - pick(0, 60_000),
            "ticket_type": pick("sale", "sale", "sale", "Sale ", None),
            "revenue_source": pick("shop", "shop", "livraison à pied"),
            "ticket_source": pick("till", "web", "", None),
            "customer_type": "regular",
            "hints_customer_id": pick("C1", "C1", "c1", "", 7, None),
            **generate_amounts(
                "subtotal",
                "total_price",
                "discount_amount",
                "return_amount",
                "tax_total",
            ),
        },
        TICKET_LINE_TABLE: {
            "id": generate_id("L", 24),
            "ticket_ticketline": generate_id(),
            "unit_id": generate_id(),
            "description": pick(
                "tea", 'a "Free SAMPLE"', "unPROMOted sample", "promo\n抹茶", None
            ),
            **product_fields,
            **generate_amounts(
                *pick(["amount"], ["Amount", "amount"], ["AMOUNT", "Amount"]),
                "priceSell",
                "cost_per_unit",
            ),
            **generate_amounts("discount_amount", "return_amount"),
        },
        TAX_TABLE: {
            "ticket_id": generate_id(),
            "ticketline_id": generate_id("L", 24),
            "tax_name": pick("VAT", "vat", None),
            "tax_rate": pick(0.095, "0.15", 0.0000005),
            "is_excise": pick(True, False, "TRUE", "false", None),
            **generate_amounts("tax_amount"),
        },
        INVENTORY_TABLE: {
            "invoice_line_id": generate_id("IL", 8),
            **product_fields,
            **generate_amounts("cost_with_excise", "quantity_on_hand"),
        },
        COST_TABLE: {
            "invoice_line_id": generate_id("IL", 8),
            **product_fields,
            **generate_amounts(
                "cost_with_excise",
                "cost_without_excise",
                "true_cost_without_excise",
                "base_cost",
                "quantity",
            ),
        },
    }.get(table, {"loyalty": {"points": [1, 2]}, "notes": ["x" * 5000]})


def _add_stores(feed: Feed) -> None:
    internal_ids = [
        {"source": "storeUrl", "sourceId": value} for value in ("b", None, "a")
    ] + [3, {"source": "datalakeStoreId"}]
    feed.store("S0001", internal_ids=json.dumps(internal_ids))
    feed.store(
        "S0002", "O002", internal_ids='[{"source": "datalakeStoreId", "sourceId": 12}]'
    )
    feed.store("S0002", "O002", name=None)
    feed.store(
        "S0005",
        None,
        analyticsid=None,
        internal_ids='[{"source": "storeUrl", "sourceId": "cut',
    )
    for day, org_id in ((-40, "O002"), (9, "O001"), (10, "O001"), (28, "unknown")):
        feed.store("moved", org_id, february(day, 10))
    feed.store("", "", datetime(1969, 7, 20))
    feed.store("closed", at=february(19))
    feed.store("closed", at=february(29), __deleted=True)
    feed.store(
        "joined",
        at=february(28, 0),
        internal_ids='{"source": "storeUrl", "sourceId": "no array"}',
    )
    for org_id, name, day in (
        ("O001", "Old", -50),
        ("O001", "New", 28),
        ("O002", "Tie", 1),
        ("O002", None, 1),
    ):
        feed.organisation(org_id, name, february(day))
