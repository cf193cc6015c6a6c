"""Scalability tests for large and skewed data, based on query plans and task metrics."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, col, count, lit, md5, xxhash64

from cdcmart.history.tickets import ticket_versions
from cdcmart.jobs.runs import count_row_changes
from cdcmart.jobs.staging import compact_log
from cdcmart.models.catalog import BASE_TABLES, MODELS
from cdcmart.monitoring.run_costs import aggregate_run_costs, labelled, recording_events
from cdcmart.operators.events import RECORD_KEY_COLUMNS, get_latest_events
from cdcmart.operators.selections import StoreSelection, KeySelection
from cdcmart.plans.derive import derive_table
from cdcmart.plans.inputs import read_inputs_for_days, read_inputs_for_keys
from cdcmart.plans.replay import build_warehouse_as_of
from cdcmart.plans.runner import run
from cdcmart.plans.scope import Scope
from cdcmart.plans.strategies import RunOptions
from cdcmart.quality.declared import cost_fanout
from cdcmart.session import with_settings
from cdcmart.sinks.layout import Layout
from cdcmart.sinks.table import Table
from cdcmart.sinks.writes import merge, replace_all, replace_where
from cdcmart.sources.feed import Sources
from tests.support.compare import collect_by_key
from tests.support.feeds import (
    COST_TABLE,
    TICKET_LINE_TABLE,
    TAX_TABLE,
    TICKET_TABLE,
    INVENTORY_TABLE,
    february,
    make_line_payload,
)

# Simulate large data: disable automatic broadcast joins and lower the AQE partition size thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    with with_settings(spark, LARGE_SCALE_CONF):
        yield


def add_skewed_rows(df, id_column, num_copies=40_000):
    """Skew `df` by appending copies of one row that differ only in `id_column`."""
    template_row = df.dropna().first().asDict()
    literals = {
        name: lit(str(template_row[name])).cast(data_type)
        for name, data_type in df.dtypes
    }
    range_df = df.sparkSession.range(num_copies, numPartitions=8).toDF("number")
    return df.unionByName(
        range_df.withColumns(literals | {id_column: md5(F.bin("number"))}).drop(
            "number"
        )
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "hot_input", "own_id"),
    [
        ("ticketline_sales", "base_pos_ticketline", "ticketline_id"),
        ("ticketline_taxes", "base_pos_ticketline_tax_log", "tax_log_id"),
        ("customer_first_tx", "base_pos_ticket", "ticket_id"),
        ("invoice_line", "ticketline_sales", "ticketline_id"),
        ("hourly_sales", "ticket_sales", "customer_id"),
    ],
)
def test_skewed_join_key_is_split_across_tasks(
    loaded, plan_of, name, hot_input, own_id
):
    inputs = {input_name: loaded.read(input_name) for input_name in MODELS[name].inputs}
    result_df = MODELS[name].compute(
        inputs | {hot_input: add_skewed_rows(inputs[hot_input], own_id)}
    )
    checksum_df = result_df.agg(bit_xor(xxhash64("*")))
    checksum_df.collect()
    assert "skew=true" in plan_of(checksum_df)


def test_latest_events_are_partially_aggregated_before_shuffle(
    spark, mixed_dir, plan_of
):
    plan = plan_of(
        get_latest_events(
            Sources.open(spark, mixed_dir).pos_staging,
            RECORD_KEY_COLUMNS,
            ["record_data"],
        )
    )
    assert "partial_max_by" in plan and "Window" not in plan


def test_skewed_invoice_line_totals_avoid_join_fanout(spark, feed, build, tmp_path):
    num_records = 30_000
    for i in range(num_records):
        feed.event(INVENTORY_TABLE, str(i), '{"invoice_line_id": "hot"}')
        feed.event(COST_TABLE, str(i), '{"invoice_line_id": "hot", "base_cost": 1}')
    assert collect_by_key(build("invoice_fact"), "ticket_id", "base_cost") == {
        None: num_records * num_records
    }
    assert (
        cost_fanout(spark, feed.write(tmp_path))
        .filter(col("row_count") == num_records)
        .count()
        == num_records
    )


def test_totals_with_duplicate_ticket_and_line_ids_avoid_join_fanout(feed, build):
    num_records = 30_000
    feed.event(INVENTORY_TABLE, "U", {"invoice_line_id": "I"})
    feed.event(COST_TABLE, "C", {"invoice_line_id": "I", "base_cost": 3})
    for i in range(num_records):
        feed.event(TICKET_TABLE, str(i), '{"id": "hot"}')
        feed.event(
            TICKET_LINE_TABLE, str(i), make_line_payload("hot", 2, id="L", unit_id="U")
        )
        feed.event(
            TAX_TABLE,
            str(i),
            '{"ticket_id": "hot", "ticketline_id": "L", "tax_amount": 1}',
        )
    report = collect_by_key(
        build("hourly_sales"), "ticket_count", "gross_sales", "base_cost", "taxes"
    )
    assert report == {1: (2 * num_records**2, 3 * num_records**2, num_records**3)}


def test_ticket_history_windows_exclude_payload_columns(spark, mixed_dir, plan_of):
    plan_nodes = plan_of(
        ticket_versions(Sources.open(spark, mixed_dir).pos_staging)
    ).split("\n\n")
    window_nodes = [node for node in plan_nodes if ") Window" in node]
    assert window_nodes and not any(
        "record_data" in node or "payload" in node for node in window_nodes
    )


def test_derive_table_pushes_down_table_filter_and_prunes_unused_fields(
    spark, mixed_dir, plan_of
):
    plan = plan_of(derive_table(Sources.open(spark, mixed_dir), "daily_customer_cnt"))
    assert "EqualTo(table_name,posper_ticket)" in plan
    assert "database_name" not in plan and "subtotal" not in plan
    assert plan.count("from_json(ArrayType(MapType(StringType,StringType") == 1


def test_store_and_date_filters_are_pushed_down_to_parquet(loaded, plan_of):
    assert "EqualTo(store_id,S0001)" in plan_of(
        loaded.table("ticket_sales").read_part(StoreSelection(("S0001",)))
    )
    window = Scope.of("incr:2024-02-29").window("hour_close")
    tickets_df = read_inputs_for_days(
        "hourly_sales", loaded.inputs_of("hourly_sales"), window
    )["ticket_sales"]
    assert "GreaterThanOrEqual(_day_of_date_close,2024-02-27)" in plan_of(tickets_df)


@pytest.fixture
def million_rows(spark, tmp_path):
    df = spark.range(1_000_000).withColumn("store_id", (col("id") % 2).cast("string"))
    return replace_all(
        Table.open(spark, str(tmp_path), Layout(rows_per_file=300_000)), df
    ).after


def get_total_result_bytes(spark, event_log):
    task_metrics_df = spark.read.schema(
        "`Task Metrics` struct<`Result Size`: bigint>"
    ).json(event_log)
    return task_metrics_df.agg(F.sum("`Task Metrics`.`Result Size`")).first()[0]


def test_tombstone_broadcast_uses_less_than_one_byte_per_row(spark, million_rows):
    halved_table = replace_where(
        million_rows, million_rows.read().limit(0), StoreSelection(("0",))
    ).after
    with recording_events(spark) as event_log:
        assert halved_table.read().agg(count("*"), F.sum("id")).first() == (
            500_000,
            500_000**2,
        )
    assert get_total_result_bytes(spark, event_log) < 500_000


def test_prefilter_is_much_smaller_than_key_set(spark, million_rows):
    with recording_events(spark) as event_log:
        assert (
            million_rows.read_around(spark.range(900_000)).filter("id < 900000").count()
            == 900_000
        )
    assert get_total_result_bytes(spark, event_log) < 3_000_000


def test_large_writes_shuffle_only_with_ordered_layout(spark, plan_of):
    df = spark.range(10**9).withColumn("store_id", col("id") % 100)
    plan = plan_of(Layout().arrange(df))
    assert "Sort" in plan and "Exchange" not in plan
    assert "rangepartitioning" in plan_of(Layout(ordered=True).arrange(df))


def test_compaction_shuffles_event_ordering_columns_once(feed, sources_of, plan_of):
    plan = plan_of(compact_log(sources_of(feed).pos_staging))
    (partial_aggregate,) = [line for line in plan.splitlines() if "partial_max" in line]
    assert partial_aggregate.count("filename#") == 1


def measure_run_cost(spark, action):
    with recording_events(spark) as event_log, labelled(spark, "work"):
        action()
    return aggregate_run_costs(spark, event_log).first()


@pytest.fixture
def long_log(feed, sources_of):
    """Return sources with 2,000 old records for store S0001 and two newer ones for S0002 per base table."""
    for base_table in BASE_TABLES.values():
        for i in range(2000):
            feed.event(base_table.source_table, str(i), {})
        for day in (20, 28):
            feed.event(
                base_table.source_table, str(day), {}, february(day), store_id="S0002"
            )
    return sources_of(feed)


def test_incremental_run_shares_one_change_scan_across_base_tables(
    spark, feed, long_log
):
    warehouse = build_warehouse_as_of(long_log, february(25), BASE_TABLES)
    cost = measure_run_cost(
        spark, lambda: run(warehouse, long_log, "incr:2024-02-29", BASE_TABLES)
    )
    assert [warehouse.read(name).count() for name in BASE_TABLES] == [2002] * 5
    stored_rows = 5 * 2001
    assert cost.rows_read - stored_rows < 3 * len(feed.events)


def test_single_file_table_is_prefiltered_before_join(spark, tmp_path):
    table = replace_all(
        Table.open(spark, str(tmp_path)),
        spark.range(500_000).withColumn("store_id", lit("1")),
    ).after
    assert 100 <= table.read_around(spark.range(100)).count() < 200


def test_store_repair_scans_log_once_for_all_base_tables(spark, feed, long_log):
    warehouse = build_warehouse_as_of(long_log, february(0), BASE_TABLES)
    cost = measure_run_cost(
        spark, lambda: run(warehouse, long_log, "store:S0002", BASE_TABLES)
    )
    assert [warehouse.read(name).count() for name in BASE_TABLES] == [2] * 5
    assert cost.rows_read < 2 * len(feed.events)


def test_hourly_sales_distinct_counts_do_not_expand_measures(loaded, plan_of):
    model = MODELS["hourly_sales"]
    plan_nodes = plan_of(
        model.compute({name: loaded.read(name) for name in model.inputs})
    ).split("\n\n")
    expand_nodes = [node for node in plan_nodes if ") Expand" in node]
    assert expand_nodes and not any("gross_sales" in node for node in expand_nodes)


def test_tables_are_written_with_zstd_compression(million_rows, tmp_path):
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.glob("data/*/*.parquet")
    }
    assert codecs == {"ZSTD"}


def get_leading_join_keys(plan):
    """Return the first left key of each sort-merge join, or its wrapping function's name (coalesce is unwrapped)."""
    return set(
        re.findall(
            r"\) SortMergeJoin.*\nLeft keys \[\d+\]: \[(?:coalesce\()?(\w+)", plan
        )
    )


@pytest.mark.usefixtures("as_if_large")
def test_key_selection_join_sorts_by_record_id_first(loaded, plan_of):
    tickets_df = loaded.read("ticket_sales")
    assert get_leading_join_keys(
        plan_of(
            KeySelection(tickets_df.select("store_id", "ticket_id")).inside(tickets_df)
        )
    ) == {"ticket_id"}


def test_run_with_apply_deletes_materializes_changes_once(spark, feed, long_log):
    warehouse = build_warehouse_as_of(long_log, february(25), BASE_TABLES)
    options = RunOptions(apply_deletes=True)
    cost = measure_run_cost(
        spark, lambda: run(warehouse, long_log, "incr:2024-02-29", BASE_TABLES, options)
    )
    state_rows, data_rows, tombstone_rows = 10, 10, 5
    assert cost.rows_written == state_rows + data_rows + tombstone_rows
    assert cost.rows_read < 4 * len(feed.events)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "ticketline_sales",
        "ticketline_taxes",
        "customer_first_tx",
        "invoice_line",
        "hourly_sales",
    ],
)
def test_large_table_joins_do_not_sort_by_store_id_first(loaded, plan_of, name):
    inputs = {input_name: loaded.read(input_name) for input_name in MODELS[name].inputs}
    result_df = MODELS[name].compute(
        inputs | {"tenant_stores": broadcast(loaded.read("tenant_stores"))}
    )
    leading_keys = get_leading_join_keys(plan_of(result_df))
    assert leading_keys and "store_id" not in leading_keys


def test_rows_removed_across_versions_are_read_in_one_scan(spark, tmp_path):
    df = spark.range(10_000).withColumn("store_id", lit("a"))
    table = replace_all(Table.open(spark, str(tmp_path)), df).after
    for key in (1, 2, 1):
        table = merge(table, df.filter(col("id") == key), ["id"]).after
    removed_df, added_df = table.read_changes(1)
    assert measure_run_cost(spark, removed_df.collect).rows_read < 1.1 * table.row_count
    assert (
        collect_by_key(removed_df, "id", "store_id")
        == collect_by_key(added_df, "id", "store_id")
        == {1: "a", 2: "a"}
    )


def test_count_row_changes_scans_tombstones_once(spark, million_rows):
    merged_table = merge(
        million_rows, million_rows.read().filter("id = 1"), ["id"]
    ).after
    halved_table = replace_where(
        merged_table, million_rows.read().filter("id = 0"), StoreSelection(("0",))
    ).after
    counts_df = count_row_changes(halved_table, merged_table.number)
    assert (
        measure_run_cost(spark, counts_df.collect).rows_read
        - 2 * million_rows.row_count
        < 1.1 * halved_table.version.tombstones.rows
    )
    assert collect_by_key(counts_df, "store_id", "rows_removed", "rows_after") == {
        "0": (499_999, 1),
        "1": (0, 500_000),
    }


@pytest.mark.parametrize(
    ("name", "key", "source", "partner"),
    [
        ("ticketline_sales", "ticket_id", "base_pos_ticketline", "base_pos_ticket"),
        (
            "ticketline_taxes",
            "ticketline_id",
            "base_pos_ticketline_tax_log",
            "ticketline_sales",
        ),
        ("invoice_line", "invoice_line_id", "base_invoice_line_cost", "base_inventory"),
    ],
)
def test_key_refresh_reads_joined_table_without_scanning_source(
    spark, loaded, plan_of, name, key, source, partner
):
    input_tables = replace(loaded, layout=Layout(rows_per_file=8)).inputs_of(name)
    inputs = read_inputs_for_keys(
        name,
        input_tables,
        KeySelection(spark.createDataFrame([("S0001", "1")], ["store_id", key])),
    )
    assert f"/{source}/" in plan_of(inputs[source])
    assert f"/{source}/" not in plan_of(inputs[partner])
