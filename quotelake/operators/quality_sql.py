"""Reference SQL (DuckDB dialect) for the data-quality views.

A valid quote has id, name, symbol and current_price; ``trim(x, ' ')``
strips only U+0020, like Spark's ``trim``; NaN is recognised by its text.
"""

DATA_QUALITY_DAILY_REPORT_SQL = """
SELECT anomesdia,
       count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE name IS NULL) AS null_name,
       count(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
       count(*) FILTER (WHERE current_price IS NULL) AS null_price,
       count(*) FILTER (WHERE current_price::VARCHAR IN ('nan', '-nan')) AS nan_price,
       count(*) FILTER (WHERE current_price::VARCHAR NOT IN ('nan', '-nan') AND current_price <= 0)
         AS nonpositive_price,
       count(*) FILTER (WHERE trim(id, ' ') = '') AS blank_id,
       count(*) FILTER (WHERE id <> trim(id, ' ') AND trim(id, ' ') <> '') AS padded_id,
       count(*) - count(DISTINCT seq) AS repeated_rows,
       count(*) FILTER (WHERE anomesdia <> strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d'))
         AS late_rows
FROM staging_quotes GROUP BY anomesdia
"""

DUPLICATE_QUOTES_REPORT_SQL = """
SELECT id, anomesdia, count(*) AS rows, count(DISTINCT seq) AS quotes,
       count(DISTINCT CASE WHEN current_price::VARCHAR IN ('nan', '-nan') THEN 'NaN'
                           ELSE current_price::VARCHAR END) AS prices,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM staging_quotes
WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
GROUP BY id, anomesdia HAVING count(*) > 1
"""

ID_VARIANT_COLLISIONS_SQL = """
SELECT lower(trim(id, ' ')) AS norm_id, anomesdia, count(DISTINCT id) AS variants,
       list_sort(list(DISTINCT id)) AS raw_ids
FROM staging_quotes
WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT id) > 1
"""

COIN_SYMBOL_CONFLICTS_SQL = """
SELECT lower(trim(symbol, ' ')) AS symbol, anomesdia, count(DISTINCT lower(trim(id, ' '))) AS coins,
       list_sort(list(DISTINCT lower(trim(id, ' ')))) AS ids
FROM staging_quotes
WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT lower(trim(id, ' '))) > 1
"""

NAME_CASE_SPLITS_SQL = """
WITH pairs AS (SELECT DISTINCT id, anomesdia, name, symbol FROM silver_quotes)
SELECT id, anomesdia, count(*) AS groups, list_sort(list(DISTINCT name)) AS names
FROM pairs GROUP BY id, anomesdia HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = """
SELECT strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS fetch_day,
       date_diff('day', (fetched_at AT TIME ZONE 'UTC')::DATE,
                 strptime(anomesdia, '%Y%m%d')::DATE)::INTEGER AS lag_days,
       count(*) AS rows
FROM staging_quotes GROUP BY 1, 2
"""

STALE_PAYLOAD_QUOTES_SQL = """
WITH q AS (
  SELECT DISTINCT seq, id, fetched_at, TRY_CAST(last_updated AS TIMESTAMPTZ) AS payload_updated
  FROM staging_quotes
)
SELECT seq, id, fetched_at, payload_updated,
       (epoch_us(fetched_at) - epoch_us(payload_updated)) / 3.6e9 AS staleness_hours
FROM q
WHERE payload_updated IS NULL OR (epoch_us(fetched_at) - epoch_us(payload_updated)) / 3.6e9 > 24
"""

DROP_INCOMPLETE_QUOTES_SQL = """
SELECT * FROM staging_quotes
WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
"""

QUARANTINE_INVALID_QUOTES_SQL = """
SELECT seq, fetched_at, anomesdia, id, name, symbol, current_price,
       concat_ws(',', CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
                 CASE WHEN symbol IS NULL THEN 'symbol' END,
                 CASE WHEN current_price IS NULL THEN 'current_price' END) AS reason
FROM staging_quotes
WHERE id IS NULL OR name IS NULL OR symbol IS NULL OR current_price IS NULL
"""

SPARKLINE_POINTS_SQL = """
WITH q AS (
  SELECT DISTINCT seq, id, fetched_at, sparkline.price AS points
  FROM staging_quotes WHERE sparkline.price IS NOT NULL
)
SELECT seq, id, fetched_at, (generate_subscripts(points, 1) - 1)::INTEGER AS idx,
       unnest(points) AS price
FROM q
"""

SPARKLINE_SUMMARY_SQL = """
WITH q AS (
  SELECT DISTINCT seq, id, list_filter(sparkline.price, lambda x: x IS NOT NULL) AS p
  FROM staging_quotes WHERE sparkline.price IS NOT NULL
)
SELECT seq, id, len(p)::INTEGER AS points,
       CASE WHEN len(p) > 0 THEN p[1] END AS first_price,
       CASE WHEN len(p) > 0 THEN p[-1] END AS last_price,
       CASE WHEN len(p) > 0 THEN list_min(p) END AS min_price,
       CASE WHEN len(p) > 0 THEN list_max(p) END AS max_price,
       CASE WHEN len(p) > 0 AND p[1] <> 0 THEN (p[-1] / p[1] - 1) * 100 END AS change_pct
FROM q
"""

SCAN_LAYER_DAYS_SQL = """
SELECT * FROM staging_quotes WHERE anomesdia BETWEEN '20250301' AND '20250331'
"""
