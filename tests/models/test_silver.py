from datetime import date

from tests.support.compare import collect_by_key, to_multiset, rows_of
from tests.support.feeds import (
    COST_TABLE,
    TICKET_LINE_TABLE,
    TAX_TABLE,
    TICKET_TABLE,
    INVENTORY_TABLE,
    february,
    make_line_payload,
)


def test_line_requires_registered_store_and_yields_one_row_per_header(feed, build):
    feed.sale("1", february(1), 5)
    feed.event(TICKET_TABLE, "other key", {"id": "1"})
    feed.event(TICKET_LINE_TABLE, "headless", make_line_payload("other key", 5))
    feed.sale("2", february(1), 5, store_id="unregistered")
    lines = rows_of(build("ticketline_sales"), "ticketline_id", "date_close")
    assert lines == to_multiset([("1", february(1)), ("1", None)])


def test_sample_and_promo_flags_match_description_substrings(feed, build):
    expected = {
        None: (False, False),
        "Free SAMPLE": (True, False),
        "unpromoted samples": (True, True),
    }
    feed.event(TICKET_TABLE, "1", {"id": "1"})
    for description in expected:
        feed.event(
            TICKET_LINE_TABLE,
            str(description),
            make_line_payload("1", 5, description=description),
        )
    assert (
        collect_by_key(
            build("ticketline_sales"), "description", "is_sample", "is_promo"
        )
        == expected
    )


def test_net_sales_is_null_only_when_an_input_is_null_on_every_line(feed, build):
    feed.sale("partly known", february(1), 10)
    feed.event(
        TICKET_LINE_TABLE,
        "a",
        make_line_payload("partly known", 5, discount_amount=None, return_amount=2),
    )
    feed.event(TICKET_TABLE, "unknown", {"id": "unknown"})
    feed.event(
        TICKET_LINE_TABLE, "b", make_line_payload("unknown", 5, discount_amount=None)
    )
    totals = collect_by_key(
        build("ticket_sales"), "ticket_id", "gross_sales", "net_sales"
    )
    assert totals == {"partly known": (15, 13), "unknown": (5, None)}


def test_tax_with_null_excise_flag_counts_only_in_total(feed, build):
    feed.sale("1", february(1), 10)
    for amount, is_excise, line_id in (
        (1, True, "L1"),
        (2, False, "L1"),
        (4, None, "L1"),
        (8, True, "1"),
    ):
        payload = {
            "ticket_id": "1",
            "ticketline_id": line_id,
            "tax_amount": amount,
            "is_excise": is_excise,
        }
        feed.event(TAX_TABLE, str(amount), payload)
    totals = collect_by_key(
        build("ticketline_tax_totals"),
        "ticket_id",
        "taxes",
        "excise_taxes",
        "sales_taxes",
    )
    assert totals == {"1": (7, 1, 2)}


def test_classifies_visits_as_new_returning_or_walk_in(feed, build):
    feed.sale("first", february(1), 5, "C1")
    feed.sale("tied", february(1), 5, "C1")
    feed.sale("later", february(2), 5, "C1")
    feed.sale("anonymous", february(1), 5)
    feed.sale("empty id", february(2), 5, "")
    feed.sale("elsewhere", february(3), 5, "C1", store_id="S0002")
    feed.event(TICKET_TABLE, "open", {"hints_customer_id": "C2"})
    expected = dict.fromkeys(["first", "tied", "empty id", "elsewhere"], "new")
    expected |= {"later": "returning", "open": "returning", "anonymous": "walk_in"}
    assert (
        collect_by_key(build("customer_first_tx"), "ticket_id", "customer_visit_type")
        == expected
    )


def test_counts_distinct_customers_per_day_by_exact_id(feed, build):
    for i, customer_id in enumerate(["C1", "C1", "c1", "", None]):
        feed.sale(str(i), february(1, 23, 59), 5, customer_id)
    feed.sale("next day", february(2, 0), 5)
    assert collect_by_key(
        build("daily_customer_cnt"), "sale_date", "unique_customer_count"
    ) == {date(2024, 2, 1): 3}


def test_attributes_cost_to_each_sale_and_unsold_units_to_null_ticket(feed, build):
    feed.event(COST_TABLE, "paid", {"invoice_line_id": "I1", "cost_with_excise": 3})
    feed.event(
        COST_TABLE, "without stock", {"invoice_line_id": "I2", "cost_with_excise": 100}
    )
    for unit_id in ("sold", "unsold"):
        feed.event(INVENTORY_TABLE, unit_id, {"invoice_line_id": "I1"})
    feed.event(TICKET_TABLE, "1", {"id": "1"})
    for description in ("sample", "regular"):
        feed.event(
            TICKET_LINE_TABLE,
            description,
            make_line_payload("1", 5, unit_id="sold", description=description),
        )
    costs = collect_by_key(
        build("invoice_fact"),
        "ticket_id",
        "cost_with_excise",
        "sample_cost_with_excise",
    )
    assert costs == {"1": (6, 3), None: (3, 0)}
