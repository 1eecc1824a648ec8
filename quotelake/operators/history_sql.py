"""Reference SQL (DuckDB dialect) for the views of the market over time.

NaN is recognised by its text, as in the other market queries.
"""

_VALID = """id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
  AND anomesdia IS NOT NULL"""
_PRICED = f"{_VALID} AND current_price::VARCHAR NOT IN ('nan', '-nan') AND current_price > 0"
_LATEST = "QUALIFY row_number() OVER (PARTITION BY lower(trim(id, ' ')), anomesdia ORDER BY fetched_at DESC, seq DESC) = 1"

COIN_LISTING_CHANGES_SQL = f"""
WITH daily AS (
  SELECT lower(trim(id, ' ')) AS coin, anomesdia AS day, market_cap FROM staging_quotes
  WHERE {_VALID} AND market_cap IS NOT NULL {_LATEST}
), listed AS (
  SELECT coin, day, row_number() OVER (PARTITION BY day ORDER BY market_cap DESC, coin)::INT AS place
  FROM daily QUALIFY place <= 150
), days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev FROM (SELECT DISTINCT day FROM listed))
SELECT d.day AS anomesdia, l.coin AS id, d.prev AS prev_anomesdia, 'entered' AS change, l.place AS rank, NULL AS prev_rank
FROM days d JOIN listed l ON l.day = d.day
WHERE d.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listed o WHERE o.day = d.prev AND o.coin = l.coin)
UNION ALL
SELECT d.day, l.coin, d.prev, 'left', NULL, l.place
FROM days d JOIN listed l ON l.day = d.prev
WHERE NOT EXISTS (SELECT 1 FROM listed o WHERE o.day = d.day AND o.coin = l.coin)
"""

MARKET_INDEX_PER_DAY_SQL = f"""
WITH daily AS (
  SELECT lower(trim(id, ' ')) AS coin, anomesdia AS day, current_price AS price, market_cap::DOUBLE AS cap
  FROM staging_quotes WHERE {_PRICED} AND market_cap > 0 AND trim(id, ' ') <> '' {_LATEST}
), days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev FROM (SELECT DISTINCT day FROM daily)
), steps AS (
  SELECT d.day, count(b.coin) AS coins, coalesce(sum(b.cap * a.price / b.price) / sum(b.cap), 1) AS factor
  FROM days d JOIN daily a ON a.day = d.day LEFT JOIN daily b ON b.day = d.prev AND b.coin = a.coin
  GROUP BY d.day
)
SELECT day AS anomesdia, coins, 1000 * product(factor) OVER (ORDER BY day) AS index_value FROM steps
"""

HOURLY_HISTORY_FROM_SPARKLINES_SQL = """
WITH points AS (
  SELECT lower(trim(id, ' ')) AS id, fetched_at, seq, len(sparkline.price) AS n,
         unnest(sparkline.price) AS price, generate_subscripts(sparkline.price, 1) AS i
  FROM staging_quotes WHERE id IS NOT NULL AND sparkline.price IS NOT NULL
)
SELECT id, date_trunc('hour', fetched_at) - to_hours(n - i) AS hour, price, fetched_at
FROM points WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', '-nan')
QUALIFY row_number() OVER (PARTITION BY id, hour ORDER BY fetched_at DESC, seq DESC) = 1
"""

NEXT_DAY_FORECAST_BACKTEST_SQL = f"""
WITH quotes AS (
  SELECT DISTINCT lower(trim(id, ' ')) AS id, anomesdia, seq, current_price FROM staging_quotes WHERE {_PRICED}
), daily AS (
  SELECT id, date_diff('day', DATE '2020-01-01', strptime(anomesdia, '%Y%m%d')::DATE) AS x, ln(avg(current_price)) AS y
  FROM quotes GROUP BY id, anomesdia
), lines AS (
  SELECT a.id, a.x, a.y, regr_intercept(b.y, b.x) + regr_slope(b.y, b.x) * a.x AS trend,
         arg_max(b.y, b.x) AS last, max(b.x) AS last_x, count(*) AS known
  FROM daily a JOIN daily b ON b.id = a.id AND b.x < a.x GROUP BY a.id, a.x, a.y
)
SELECT id, count(*) AS forecasts, exp(avg(abs(trend - y))) AS trend_factor, exp(avg(abs(last - y))) AS naive_factor
FROM lines WHERE last_x = x - 1 AND known >= 2 GROUP BY id
"""
