"""Reference SQL (DuckDB dialect) for the cross-layer views."""

LAYER_ROW_COUNTS_SQL = """
SELECT 'staging' AS layer, anomesdia, count(*) AS records FROM staging_quotes GROUP BY anomesdia
UNION ALL SELECT 'bronze', anomesdia, count(*) FROM bronze_quotes GROUP BY anomesdia
UNION ALL SELECT 'silver', anomesdia, count(*) FROM silver_quotes GROUP BY anomesdia
UNION ALL SELECT 'gold', anomesdia, count(*) FROM gold_history GROUP BY anomesdia
"""

LAYER_FRESHNESS_SQL = """
WITH latest AS (
  SELECT 'staging' AS layer, max(anomesdia) AS latest_day FROM staging_quotes
  UNION ALL SELECT 'bronze', max(anomesdia) FROM bronze_quotes
  UNION ALL SELECT 'silver', max(anomesdia) FROM silver_quotes
  UNION ALL SELECT 'gold', max(anomesdia) FROM gold_history
)
SELECT layer, latest_day,
       date_diff('day', strptime(latest_day, '%Y%m%d')::DATE,
                 strptime((SELECT latest_day FROM latest WHERE layer = 'staging'), '%Y%m%d')::DATE
       )::INTEGER AS days_behind
FROM latest
"""

GOLD_SILVER_RECONCILIATION_SQL = """
WITH s AS (SELECT anomesdia, count(*) AS silver_rows FROM silver_quotes GROUP BY anomesdia),
g AS (
  SELECT anomesdia, sum(records_count) AS gold_records FROM (
    SELECT *, max(last_updated) OVER (PARTITION BY id, name, symbol, anomesdia) AS newest
    FROM gold_history
  ) WHERE last_updated = newest GROUP BY anomesdia
)
SELECT coalesce(s.anomesdia, g.anomesdia) AS anomesdia, coalesce(silver_rows, 0) AS silver_rows,
       coalesce(gold_records, 0)::BIGINT AS gold_records,
       coalesce(silver_rows, 0) = coalesce(gold_records, 0) AS matches
FROM s FULL OUTER JOIN g ON s.anomesdia = g.anomesdia
"""
