"""DuckDB reference queries that tests use to verify the final output of the streaming jobs."""

from cdcmart.models.sql import BASE_TABLE_SOURCES, with_model_ctes

BASE_ROWS_PER_STORE_SQL = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS target_table, store_id, count(*) AS row_count, max(sync_date) AS last_sync_date,
                   max(load_date) AS last_load_date
            FROM {name} GROUP BY store_id"""
        for name in BASE_TABLE_SOURCES
    )
)

DISTINCT_CHANGES_SQL = """
    SELECT DISTINCT table_name, store_id, record_key, sync_date, debezium_op, deleted, record_data FROM pos_staging"""

HOURLY_ACTIVITY_SQL = """
    SELECT store_id, table_name, date_trunc('hour', sync_date) AS sync_hour, count(*) AS event_count,
           count(*) FILTER (debezium_op = 'c') AS creates, count(*) FILTER (debezium_op = 'u') AS updates,
           count(*) FILTER (debezium_op = 'd') AS deletes, count(*) FILTER (debezium_op = 'r') AS snapshots,
           count(*) FILTER (load_date > sync_date + INTERVAL 3 HOUR) AS late_count
    FROM pos_staging WHERE sync_date IS NOT NULL GROUP BY ALL"""

FEED_SESSIONS_SQL = """
    SELECT store_id, min(sync_date) AS first_sync_date, max(sync_date) AS last_sync_date, count(*) AS event_count
    FROM (SELECT *, count(*) FILTER (pause > INTERVAL 3 HOUR) OVER (PARTITION BY store_id ORDER BY sync_date) AS spell
          FROM (SELECT store_id, sync_date, sync_date - lag(sync_date) OVER (PARTITION BY store_id ORDER BY sync_date)
              AS pause
                FROM pos_staging WHERE sync_date IS NOT NULL))
    GROUP BY store_id, spell"""
