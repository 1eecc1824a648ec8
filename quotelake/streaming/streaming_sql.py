"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from quotelake.operators.market_sql import DAILY_PRICE_SUMMARY_SQL
from quotelake.sources.responses_sql import INGEST_SNAPSHOTS_SQL

# Streamed ingest lands exactly what a batch ingest lands.
STREAM_INGEST_RESPONSES_SQL = INGEST_SNAPSHOTS_SQL

STREAM_HOURLY_PRICE_WINDOWS_SQL = """
WITH q AS (
  SELECT DISTINCT lower(trim(id, ' ')) AS id, seq, fetched_at, current_price
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL
    AND current_price IS NOT NULL AND current_price::VARCHAR NOT IN ('nan', '-nan')
)
SELECT id, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS quotes, avg(current_price) AS avg_price, min(current_price) AS min_price,
       max(current_price) AS max_price
FROM q GROUP BY 1, 2
"""

# The streamed bronze equals a batch merge of all staging into an empty bronze.
STREAM_BRONZE_UPSERT_SQL = """
SELECT seq, fetched_at, anomesdia, id, symbol, name, current_price, market_cap, market_cap_rank,
       total_volume, price_change_percentage_24h, last_updated
FROM (
  SELECT *, row_number() OVER (PARTITION BY id, anomesdia ORDER BY fetched_at DESC, seq DESC) AS rn
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
) WHERE rn = 1
"""

STREAM_GOLD_UPSERT_SQL = """
SELECT id, name, symbol, anomesdia, avg(current_price) AS avg_price_usd,
       min(current_price) AS min_price_usd, max(current_price) AS max_price_usd,
       count(*) AS records_count
FROM silver_quotes GROUP BY id, name, symbol, anomesdia
"""

# Daily prices over history and responses together; at one time, responses rank above history.
NEAR_REAL_TIME_REFRESH_SQL = DAILY_PRICE_SUMMARY_SQL.replace("FROM staging_quotes", f"""FROM (
  SELECT seq::HUGEINT AS seq, fetched_at, anomesdia, id, symbol, name, current_price FROM staging_quotes
  UNION ALL
  SELECT (response_id::HUGEINT + 1) * 1000000000000000000000 + pos, fetched_at, anomesdia, id, symbol, name, current_price
  FROM ({INGEST_SNAPSHOTS_SQL})
)""")
