import pytest

from cdcmart.quality import declared, drift, reconciliation, row_rules, sql
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    declared.not_null_checks: sql.NOT_NULL_CHECKS_SQL,
    declared.unique_key_checks: sql.UNIQUE_KEY_CHECKS_SQL,
    declared.value_rule_checks: sql.VALUE_RULE_CHECKS_SQL,
    declared.synth_key_collisions: sql.SYNTH_KEY_COLLISIONS_SQL,
    declared.cost_fanout: sql.COST_FANOUT_SQL,
    row_rules.row_rule_checks: sql.ROW_RULE_CHECKS_SQL,
    row_rules.hourly_read_back_validation: sql.HOURLY_READ_BACK_VALIDATION_SQL,
    reconciliation.customer_count_crosscheck: sql.CUSTOMER_COUNT_CROSSCHECK_SQL,
    reconciliation.orphan_records: sql.ORPHAN_RECORDS_SQL,
    reconciliation.misattributed_visits: sql.MISATTRIBUTED_VISITS_SQL,
    reconciliation.header_line_reconciliation: sql.HEADER_LINE_RECONCILIATION_SQL,
    reconciliation.layer_totals_reconciliation: sql.LAYER_TOTALS_RECONCILIATION_SQL,
    drift.delete_drift: sql.DELETE_DRIFT_SQL,
    drift.store_repair_queue: sql.STORE_REPAIR_QUEUE_SQL,
    drift.hourly_drift: sql.HOURLY_DRIFT_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, mixed_dir, job):
    assert_matches_sql(job(spark, mixed_dir), REFERENCE_SQL[job], mixed_dir)


@pytest.mark.parametrize("job", [declared.not_null_checks, declared.unique_key_checks])
def test_empty_tables_pass(spark, empty_dir, job):
    assert_matches_sql(
        job(spark, empty_dir).filter("passed"), REFERENCE_SQL[job], empty_dir
    )
