import pytest

from cdcmart.jobs import sql, staging
from cdcmart.models.catalog import BASE_TABLES, MODELS
from tests.support.compare import assert_matches_sql, rows_of

REFERENCE_SQL = {
    staging.staging_compaction: sql.STAGING_COMPACTION_SQL,
    staging.payload_quarantine: sql.PAYLOAD_QUARANTINE_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, mixed_dir, job):
    assert_matches_sql(job(spark, mixed_dir), REFERENCE_SQL[job], mixed_dir)


def test_log_compaction_is_idempotent_and_yields_same_base_tables(
    spark, mixed_dir, loaded
):
    compacted = staging.staging_compaction(spark, mixed_dir)
    assert rows_of(staging.compact_log(compacted)) == rows_of(compacted)
    for name in BASE_TABLES:
        assert rows_of(MODELS[name].compute({"pos_staging": compacted})) == rows_of(
            loaded.read(name)
        )
