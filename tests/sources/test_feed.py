from datetime import timedelta

from tests.support.compare import to_multiset, rows_of
from tests.support.feeds import TICKET_TABLE, Feed, february


def test_source_cutoff_is_exclusive(sources_of):
    feed, cutoff = Feed(), february(28, 0)
    for name, timestamp in (
        ("seen", cutoff - timedelta(milliseconds=1)),
        ("unseen", cutoff),
    ):
        feed.event(TICKET_TABLE, name, None, load_date=timestamp)
        feed.store(name, at=timestamp)
        feed.organisation(name, name, timestamp)
    snapshot = sources_of(feed).before(cutoff)
    assert rows_of(snapshot.pos_staging, "record_key") == to_multiset([("seen",)])
    assert rows_of(snapshot.platform_organization_entity, "id") == to_multiset(
        [("seen",)]
    )
    assert rows_of(snapshot.platform_organization_organization, "id") == to_multiset(
        [("seen",)]
    )
