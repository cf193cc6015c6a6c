"""DuckDB reference queries for run request sizing, used by the tests to verify the Spark job."""

from cdcmart.models.sql import with_model_ctes

RUN_REQUEST_SCOPES_SQL = with_model_ctes(
    """
    SELECT request_id, strategy, date_from, date_to, store_id, org_id,
           CASE WHEN strategy <> 'invalid' THEN (
               SELECT coalesce(sum(events), 0)::BIGINT FROM tallies
               WHERE strategy = 'truncate_insert' OR day BETWEEN date_from AND date_to
                  OR tallies.store_id = scopes.store_id OR tallies.org_id = scopes.org_id
           ) END AS event_count
    FROM scopes""",
    tallies="""
        SELECT store_id, org_id, process_date::DATE AS day, count(*) AS events
        FROM pos_staging LEFT JOIN tenant_stores USING (store_id) GROUP BY ALL""",
    scopes=r"""
        SELECT request_id, string_split(partition_key, ':') AS parts,
               CASE WHEN regexp_full_match(partition_key,
                   '(incr|daily):\d{4}-\d\d-\d\d|range:\d{4}-\d\d-\d\d:-?\d{1,5}')
                     AND parts[2] >= '0001' THEN try_cast(parts[2] AS DATE) END AS date_to,
               date_to - CASE parts[1] WHEN 'incr' THEN 2 WHEN 'daily' THEN 30
                         ELSE try_cast(parts[3] AS INTEGER) END AS date_from,
               CASE WHEN partition_key LIKE 'store:_%' THEN partition_key[7:] END AS store_id,
               CASE WHEN partition_key LIKE 'org:_%' THEN partition_key[5:] END AS org_id,
               CASE WHEN partition_key = 'full' THEN 'truncate_insert' WHEN date_to IS NOT NULL THEN 'merge'
                    WHEN coalesce(store_id, org_id) IS NOT NULL THEN 'delete_insert' ELSE 'invalid' END AS strategy
        FROM run_requests""",
)

SCHEDULED_RUN_KEYS_SQL = """
    WITH runs AS (
        SELECT request_id, requested_at, partition_key,
               requested_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' AS local_time,
               local_time::DATE AS day,
               CASE job_name WHEN 'incremental_job' THEN 2 WHEN 'weekly_refresh_job' THEN 30 END AS days_back,
               CASE days_back WHEN 2 THEN 'incr:' || day WHEN 30 THEN 'daily:' || day ELSE 'full' END AS scope_key,
               lag(requested_at, 1, '-infinity') OVER (ORDER BY requested_at, request_id) AS previous
        FROM run_requests WHERE job_name IN ('incremental_job', 'weekly_refresh_job', 'monthly_full_job'))
    SELECT request_id, local_time, scope_key, partition_key IS NOT DISTINCT FROM scope_key AS key_matches,
           count(load_date) AS new_events,
           count(load_date) FILTER (
               scope_key <> 'full' AND (process_date::DATE BETWEEN day - days_back AND day) IS NOT TRUE
           ) AS outside_window
    FROM runs LEFT JOIN pos_staging ON load_date >= previous AND load_date < requested_at GROUP BY ALL"""
