"""Reference SQL (DuckDB dialect) for the run-log views; statuses compare upper-cased."""

RUN_HEALTH_SQL = """
WITH a AS (SELECT *, upper(status) AS st FROM step_runs),
r AS (
  SELECT run_id, min(started_at) AS started_at,
         CASE WHEN count(*) FILTER (WHERE finished_at IS NULL) = 0 THEN max(finished_at) END
           AS finished_at,
         bool_or(st = 'RUNNING') AS running,
         bool_or(st = 'SUCCEEDED' AND step = 'gold') AS done,
         first(st ORDER BY started_at DESC, attempt_id DESC) FILTER (WHERE st <> 'SUCCEEDED')
           AS last_status,
         first(step ORDER BY started_at DESC, attempt_id DESC) FILTER (WHERE st <> 'SUCCEEDED')
           AS last_step,
         count(*) AS attempts, count(DISTINCT step) AS steps
  FROM a GROUP BY run_id
)
SELECT run_id, started_at, finished_at,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s,
       CASE WHEN running THEN 'RUNNING' WHEN done THEN 'SUCCEEDED' ELSE last_status END AS outcome,
       CASE WHEN NOT running AND NOT done THEN last_step END AS failed_step,
       attempts, attempts - steps AS retries
FROM r
"""

RESTART_PLAN_SQL = """
WITH r AS (
  SELECT run_id,
         bool_or(upper(status) = 'RUNNING') AS running,
         bool_or(upper(status) = 'SUCCEEDED' AND step = 'gold') AS done,
         coalesce(list(step) FILTER (WHERE upper(status) = 'SUCCEEDED'), []) AS ok
  FROM step_runs GROUP BY run_id
),
t AS (
  SELECT run_id,
         list_filter(['ingest', 'bronze', 'catalog', 'silver', 'gold'],
                     lambda s: NOT list_contains(ok, s)) AS todo
  FROM r WHERE NOT running AND NOT done
)
SELECT run_id, todo[1] AS restart_from, todo FROM t
"""

STEP_DURATION_STATS_SQL = """
WITH ok AS (
  SELECT step, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS d
  FROM step_runs WHERE upper(status) = 'SUCCEEDED' AND finished_at IS NOT NULL
)
SELECT step, count(*) AS attempts, quantile_cont(d, 0.5) AS median_s,
       quantile_cont(d, 0.95) AS p95_s, max(d) AS max_s
FROM ok GROUP BY step
"""
