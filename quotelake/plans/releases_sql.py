"""Reference SQL (DuckDB dialect) for gold by run."""

from quotelake.operators.market_sql import DAILY_PRICE_SUMMARY_SQL

GOLD_AS_OF_RUN_SQL = """
SELECT g.* FROM gold_history g JOIN (
  SELECT anomesdia, max(last_updated) AS run FROM gold_history
  WHERE last_updated <= TIMESTAMPTZ '2025-06-30 00:00:00+00' GROUP BY anomesdia
) d ON g.anomesdia = d.anomesdia AND g.last_updated = d.run
"""

GOLD_CHANGE_FEED_SQL = """
WITH steps AS (
  SELECT anomesdia, last_updated AS run, lag(last_updated) OVER (PARTITION BY anomesdia ORDER BY last_updated) AS before
  FROM (SELECT DISTINCT anomesdia, last_updated FROM gold_history)
), new AS (SELECT g.*, s.run FROM gold_history g JOIN steps s ON g.anomesdia = s.anomesdia AND g.last_updated = s.run
), old AS (SELECT g.*, s.run FROM gold_history g JOIN steps s ON g.anomesdia = s.anomesdia AND g.last_updated = s.before)
SELECT coalesce(n.run, o.run) AS run_at,
       CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(n.id, o.id) AS id, coalesce(n.name, o.name) AS name, coalesce(n.symbol, o.symbol) AS symbol,
       coalesce(n.anomesdia, o.anomesdia) AS anomesdia, n.avg_price_usd, n.min_price_usd, n.max_price_usd, n.records_count
FROM new n FULL JOIN old o ON n.run = o.run AND n.id = o.id AND n.name = o.name AND n.symbol = o.symbol AND n.anomesdia = o.anomesdia
WHERE n.id IS NULL OR o.id IS NULL OR (n.avg_price_usd, n.min_price_usd, n.max_price_usd, n.records_count)
  IS DISTINCT FROM (o.avg_price_usd, o.min_price_usd, o.max_price_usd, o.records_count)
"""

# Gold over all staging rows but those fetched in June 2025.
WITHDRAW_FAULTY_FETCHES_SQL = DAILY_PRICE_SUMMARY_SQL.replace("FROM staging_quotes", """FROM (
  SELECT * FROM staging_quotes WHERE NOT (fetched_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
                                          AND fetched_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'))""")
