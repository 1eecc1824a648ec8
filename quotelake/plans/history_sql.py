"""Reference SQL (DuckDB dialect) for the history repairs and published views."""

REPAIR_BRONZE_HISTORY_SQL = """
SELECT seq, fetched_at, anomesdia, id, symbol, name, current_price, market_cap, market_cap_rank,
       total_volume, price_change_percentage_24h, last_updated, data_processamento
FROM (
  SELECT *, row_number() OVER (PARTITION BY id, anomesdia
                               ORDER BY data_processamento DESC, fetched_at DESC, seq DESC) AS rn
  FROM bronze_quotes
) WHERE rn = 1
"""

REPAIR_SILVER_HISTORY_SQL = """
SELECT seq, fetched_at, anomesdia, id, symbol, name, current_price, market_cap, total_volume,
       price_change_percentage_24h, data_processamento, last_updated
FROM (
  SELECT *, row_number() OVER (PARTITION BY seq ORDER BY last_updated DESC, data_processamento DESC) AS rn
  FROM silver_quotes
) WHERE rn = 1
"""

REPAIR_GOLD_HISTORY_SQL = """
SELECT id, name, symbol, anomesdia,
       arg_max(avg_price_usd, last_updated) AS avg_price_usd,
       arg_max(min_price_usd, last_updated) AS min_price_usd,
       arg_max(max_price_usd, last_updated) AS max_price_usd,
       arg_min(records_count, last_updated) AS records_count,
       max(last_updated) AS last_updated, count(*) AS copies
FROM gold_history GROUP BY id, name, symbol, anomesdia
"""

PUBLISHED_COINS_VIEW_SQL = """
SELECT id, name, symbol, current_price, last_updated, anomesdia FROM silver_quotes
"""

PUBLISHED_AGGREGATES_VIEW_SQL = """
SELECT id, name, symbol, avg_price_usd, min_price_usd, max_price_usd, records_count, last_updated,
       anomesdia
FROM gold_history
"""

# Bronze over all staging: valid rows, newest quote per raw id and day.
BRONZE_REFRESH_SQL = """
SELECT seq, fetched_at, anomesdia, id, symbol, name, current_price, market_cap, market_cap_rank,
       total_volume, price_change_percentage_24h, last_updated, sparkline
FROM (
  SELECT *, row_number() OVER (PARTITION BY id, anomesdia ORDER BY fetched_at DESC, seq DESC) AS rn
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
) WHERE rn = 1
"""

# Silver over all bronze rows: normalized keys and labels, prices rounded
# half away from zero through DECIMAL.
SILVER_REFRESH_SQL = """
SELECT seq, fetched_at, anomesdia, lower(trim(id, ' ')) AS id, lower(trim(symbol, ' ')) AS symbol,
       trim(name, ' ') AS name,
       CASE WHEN current_price::VARCHAR IN ('nan', '-nan') THEN current_price
            ELSE round(TRY_CAST(current_price::VARCHAR AS DECIMAL(38, 18)), 4)::DOUBLE END
         AS current_price,
       market_cap, market_cap_rank, total_volume, price_change_percentage_24h, data_processamento
FROM bronze_quotes
WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
  AND anomesdia IS NOT NULL
"""

# Gold over all silver rows, copies included.
GOLD_REFRESH_SQL = """
SELECT id, name, symbol, anomesdia, avg(current_price) AS avg_price_usd,
       min(current_price) AS min_price_usd, max(current_price) AS max_price_usd,
       count(*) AS records_count
FROM silver_quotes GROUP BY id, name, symbol, anomesdia
"""

# Upsert of valid staging rows into bronze history (days known), newest wins;
# the same quote in both is taken from staging, bronze copies from the latest run.
MERGE_STAGING_INTO_BRONZE_SQL = """
WITH candidates AS (
  SELECT seq, fetched_at, anomesdia, id, symbol, name, current_price, market_cap, market_cap_rank,
         total_volume, price_change_percentage_24h, last_updated, 1 AS fresh,
         NULL::TIMESTAMPTZ AS data_processamento
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
  UNION ALL
  SELECT seq, fetched_at, anomesdia, id, symbol, name, current_price, market_cap, market_cap_rank,
         total_volume, price_change_percentage_24h, last_updated, 0 AS fresh,
         data_processamento
  FROM bronze_quotes WHERE anomesdia IS NOT NULL
)
SELECT * EXCLUDE (rn, fresh, data_processamento) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, anomesdia
                               ORDER BY fetched_at DESC, seq DESC, fresh DESC,
                                        data_processamento DESC) AS rn
  FROM candidates
) WHERE rn = 1
"""

# Gold for the days of the newest silver run, over all silver rows of those days.
INCREMENTAL_GOLD_NEW_DAYS_SQL = """
WITH d AS (
  SELECT DISTINCT anomesdia FROM silver_quotes
  WHERE last_updated = (SELECT max(last_updated) FROM silver_quotes)
)
SELECT id, name, symbol, anomesdia, avg(current_price) AS avg_price_usd,
       min(current_price) AS min_price_usd, max(current_price) AS max_price_usd,
       count(*) AS records_count
FROM silver_quotes WHERE anomesdia IN (SELECT anomesdia FROM d)
GROUP BY id, name, symbol, anomesdia
"""

# One legacy append run: gold over silver history plus normalized bronze.
REFINE_APPEND_LEGACY_SQL = """
WITH appended AS (
  SELECT lower(trim(id, ' ')) AS id, trim(name, ' ') AS name, lower(trim(symbol, ' ')) AS symbol,
         anomesdia,
         CASE WHEN current_price::VARCHAR IN ('nan', '-nan') THEN current_price
              ELSE round(TRY_CAST(current_price::VARCHAR AS DECIMAL(38, 18)), 4)::DOUBLE END
           AS current_price
  FROM bronze_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
    AND anomesdia IS NOT NULL
),
history AS (
  SELECT id, name, symbol, anomesdia, current_price FROM silver_quotes
  UNION ALL SELECT * FROM appended
)
SELECT id, name, symbol, anomesdia, avg(current_price) AS avg_price_usd,
       min(current_price) AS min_price_usd, max(current_price) AS max_price_usd,
       count(*) AS records_count
FROM history GROUP BY id, name, symbol, anomesdia
"""
