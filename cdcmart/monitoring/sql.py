"""Reference DuckDB SQL for the feed monitors, used by the tests to validate the Spark jobs."""

from cdcmart.models.sql import (
    PAYLOAD_JSON_SQL,
    IS_LIVE_SQL,
    OLDEST_FIRST,
    with_model_ctes,
)

PAYLOAD_FIELD_PROFILE_SQL = f"""
    SELECT table_name, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
                ELSE 'number' END AS json_type,
           count(*) AS event_count, count(DISTINCT store_id) AS store_count,
           min(load_date) AS first_load_date, max(load_date) AS last_load_date
    FROM (SELECT table_name, store_id, load_date, unnest(json_keys(doc)) AS field_name,
                 unnest(json_type(doc, '$.*')) AS kind
          FROM (SELECT *, {PAYLOAD_JSON_SQL} AS doc FROM pos_staging))
    GROUP BY ALL"""

STAGE_FILE_AUDIT_SQL = """
    SELECT filename, load_date, count(*) AS row_count, count(DISTINCT file_row_number) AS line_count,
           greatest(max(file_row_number), 0) - count(DISTINCT file_row_number) FILTER (file_row_number > 0)
               AS missing_lines,
           max(nth_load) > 1 AS is_reload
    FROM (SELECT *, rank() OVER (PARTITION BY file_content_key ORDER BY load_date, filename) AS nth_load
          FROM pos_staging)
    GROUP BY ALL"""

CHANGE_SEQUENCE_ANOMALIES_SQL = f"""
    SELECT table_name, store_id, record_key, count(*) AS event_count,
           bool_or(nth = 1 AND ifnull(debezium_op, '') NOT IN ('c', 'r')) AS no_create,
           bool_or(live AND was_live IS FALSE) AS revived,
           bool_or((last_load > load_date) IS TRUE) AS out_of_order,
           bool_or(sync_date IS NOT NULL AND payloads > 1) AS conflicting_tie
    FROM (SELECT *, row_number() OVER events AS nth, lag(live) OVER events AS was_live,
                 lag(load_date) OVER events AS last_load,
                 count(DISTINCT record_data) OVER (PARTITION BY table_name, store_id, record_key, sync_date) AS payloads
          FROM (SELECT DISTINCT *, {IS_LIVE_SQL} AS live FROM pos_staging)
          WINDOW events AS (PARTITION BY table_name, store_id, record_key ORDER BY {OLDEST_FIRST}))
    GROUP BY ALL HAVING no_create OR revived OR out_of_order OR conflicting_tie"""

STORE_FRESHNESS_SQL = with_model_ctes(
    """
    SELECT *, CASE WHEN store_id NOT IN (SELECT store_id FROM tenant_stores) THEN 'unregistered'
                   WHEN event_count = 0 THEN 'silent' WHEN idle_seconds > 172800 THEN 'stale' ELSE 'fresh' END AS status
    FROM feeds""",
    feeds="""
        SELECT store_id, org_id, count(load_date) AS event_count, max(load_date) AS last_load_date,
               max(pos_staging.sync_date) AS last_sync_date,
               ((SELECT epoch_us(max(load_date)) FROM pos_staging) - epoch_us(max(load_date))) // 1000000
                   AS idle_seconds
        FROM pos_staging FULL JOIN tenant_stores USING (store_id) GROUP BY store_id, org_id""",
)

LATE_ARRIVAL_COVERAGE_SQL = """
    SELECT table_name, load_date::DATE AS load_day, count(*) AS event_count,
           count(*) FILTER (late <= 2) AS within_incremental, count(*) FILTER (late BETWEEN 3 AND 30) AS within_weekly,
           count(*) FILTER (late > 30) AS beyond_windows, count(*) FILTER (process_date IS NULL) AS undated,
           count(DISTINCT store_id) FILTER (late > 2) AS late_stores, max(late)::INTEGER AS max_lag_days
    FROM (SELECT *, load_date::DATE - process_date::DATE AS late FROM pos_staging) GROUP BY ALL"""
