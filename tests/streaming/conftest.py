import pytest

from tests.support.feeds import Feed, write_staging_file


@pytest.fixture
def deliveries(mixed_dir, tmp_path):
    """Write the mixed dataset's randomly ordered events in batches, yielding the source directory after each."""

    def write_batches(num_batches):
        feed = Feed.read(mixed_dir)
        source_dir = tmp_path / "sources"
        events = list(feed.events)
        feed.events[:] = events[0::num_batches]
        yield feed.write(source_dir)
        for batch_index in range(1, num_batches):
            write_staging_file(events[batch_index::num_batches], source_dir)
            yield str(source_dir)

    return write_batches


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "warehouse")
