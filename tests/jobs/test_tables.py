import pytest

from cdcmart.jobs import tables
from cdcmart.models import sql
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    tables.base_pos_ticket: sql.BASE_POS_TICKET_SQL,
    tables.base_pos_ticketline: sql.BASE_POS_TICKETLINE_SQL,
    tables.base_pos_ticketline_tax_log: sql.BASE_POS_TICKETLINE_TAX_LOG_SQL,
    tables.base_inventory: sql.BASE_INVENTORY_SQL,
    tables.base_invoice_line_cost: sql.BASE_INVOICE_LINE_COST_SQL,
    tables.tenant_stores: sql.TENANT_STORES_SQL,
    tables.ticketline_sales: sql.TICKETLINE_SALES_SQL,
    tables.ticket_sales: sql.TICKET_SALES_SQL,
    tables.ticketline_taxes: sql.TICKETLINE_TAXES_SQL,
    tables.ticketline_tax_totals: sql.TICKETLINE_TAX_TOTALS_SQL,
    tables.customer_first_tx_timestamp: sql.CUSTOMER_FIRST_TX_TIMESTAMP_SQL,
    tables.customer_first_tx: sql.CUSTOMER_FIRST_TX_SQL,
    tables.daily_customer_cnt: sql.DAILY_CUSTOMER_CNT_SQL,
    tables.invoice_line: sql.INVOICE_LINE_SQL,
    tables.invoice_fact: sql.INVOICE_FACT_SQL,
    tables.hourly_sales: sql.HOURLY_SALES_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, mixed_dir, job):
    assert_matches_sql(job(spark, mixed_dir), REFERENCE_SQL[job], mixed_dir)
