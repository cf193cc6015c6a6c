"""Jobs that each build one warehouse table from the sources, write it and return the written rows."""

from pyspark.sql import DataFrame, SparkSession

from cdcmart.plans.replay import write_standalone_table
from cdcmart.sources.feed import Sources


def _materialize_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    return write_standalone_table(Sources.open(spark, source_dir), table_name).read()


def base_pos_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the bronze table of live ticket headers."""
    return _materialize_table(spark, source_dir, "base_pos_ticket")


def base_pos_ticketline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the bronze table of live ticket lines and their totals."""
    return _materialize_table(spark, source_dir, "base_pos_ticketline")


def base_pos_ticketline_tax_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the bronze table of live ticket line tax entries."""
    return _materialize_table(spark, source_dir, "base_pos_ticketline_tax_log")


def base_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the bronze table of live inventory units."""
    return _materialize_table(spark, source_dir, "base_inventory")


def base_invoice_line_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the bronze table of live supplier invoice cost entries."""
    return _materialize_table(spark, source_dir, "base_invoice_line_cost")


def tenant_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the bronze table of active stores and their organisations."""
    return _materialize_table(spark, source_dir, "tenant_stores")


def ticketline_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver table of sale lines enriched with ticket and store attributes."""
    return _materialize_table(spark, source_dir, "ticketline_sales")


def ticket_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver table of sales per ticket, before and after discounts and returns."""
    return _materialize_table(spark, source_dir, "ticket_sales")


def ticketline_taxes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver table of tax entries for current sale lines."""
    return _materialize_table(spark, source_dir, "ticketline_taxes")


def ticketline_tax_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver table of tax totals per ticket, split into excise and sales taxes."""
    return _materialize_table(spark, source_dir, "ticketline_tax_totals")


def customer_first_tx_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver table of first purchase timestamps per customer and store."""
    return _materialize_table(spark, source_dir, "customer_first_tx_timestamp")


def customer_first_tx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver table that classifies each ticket by visit type."""
    return _materialize_table(spark, source_dir, "customer_first_tx")


def daily_customer_cnt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver table of distinct customer counts per store and day."""
    return _materialize_table(spark, source_dir, "daily_customer_cnt")


def invoice_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver table of supplier costs joined to sale lines through inventory units."""
    return _materialize_table(spark, source_dir, "invoice_line")


def invoice_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver table of cost of goods sold per ticket."""
    return _materialize_table(spark, source_dir, "invoice_fact")


def hourly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the gold table of sales, taxes and costs per store, hour and sale type."""
    return _materialize_table(spark, source_dir, "hourly_sales")
