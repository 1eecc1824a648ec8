"""Reference SQL (DuckDB dialect) for the market analytics, over tables named
as in the lake.  Each constant states the result its query must return;
the tests compare the Spark query with it.

Conventions: a valid quote has id, name, symbol and current_price; the coin
key is ``lower(trim(id, ' '))`` (only U+0020 stripped); UTC days come from
``fetched_at AT TIME ZONE 'UTC'``.  NaN is recognised by its text, because
DuckDB's ``isnan`` misses some NaN values read from Parquet.
"""

LATEST_QUOTE_PER_COIN_SQL = """
SELECT id, fetched_at, anomesdia, current_price, market_cap, market_cap_rank, symbol, name
FROM (
  SELECT lower(trim(id, ' ')) AS id, fetched_at, anomesdia, current_price, market_cap,
         market_cap_rank, symbol, name,
         row_number() OVER (PARTITION BY lower(trim(id, ' ')) ORDER BY fetched_at DESC, seq DESC) AS rn
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
) WHERE rn = 1
"""

# Daily price of each silver coin-day: mean over distinct quotes, NaN ignored.
_SILVER_DAILY = """
quote_prices AS (
  SELECT id, anomesdia, seq, max(CASE WHEN NOT current_price::VARCHAR IN ('nan', '-nan') THEN current_price END) AS p
  FROM silver_quotes GROUP BY id, anomesdia, seq
),
daily AS (
  SELECT id, anomesdia, avg(p) AS price, strptime(anomesdia, '%Y%m%d')::DATE AS day
  FROM quote_prices GROUP BY id, anomesdia HAVING avg(p) IS NOT NULL
)"""

COIN_DAILY_RETURNS_SQL = f"""
WITH {_SILVER_DAILY}
SELECT id, anomesdia, price,
       lag(anomesdia) OVER w AS prev_anomesdia,
       CASE WHEN lag(price) OVER w <> 0 THEN price / lag(price) OVER w - 1 END AS daily_return
FROM daily WINDOW w AS (PARTITION BY id ORDER BY anomesdia)
"""

ROLLING_7DAY_AVERAGE_SQL = f"""
WITH {_SILVER_DAILY}
SELECT id, anomesdia, price,
       avg(price) OVER w AS avg_7d, count(*) OVER w AS days_in_window
FROM daily
WINDOW w AS (PARTITION BY id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

WEEKLY_OHLC_SQL = """
WITH q AS (
  SELECT DISTINCT lower(trim(id, ' ')) AS id, seq, fetched_at, current_price
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL
    AND current_price IS NOT NULL AND NOT current_price::VARCHAR IN ('nan', '-nan')
)
SELECT id, date_trunc('week', fetched_at AT TIME ZONE 'UTC')::DATE AS week_start,
       first(current_price ORDER BY fetched_at, seq) AS open,
       max(current_price) AS high, min(current_price) AS low,
       first(current_price ORDER BY fetched_at DESC, seq DESC) AS close,
       count(*) AS quotes
FROM q GROUP BY 1, 2
"""

TOP_MOVERS_PER_DAY_SQL = f"""
WITH {_SILVER_DAILY},
returns AS (
  SELECT id, anomesdia,
         CASE WHEN lag(price) OVER w <> 0 THEN price / lag(price) OVER w - 1 END AS daily_return
  FROM daily WINDOW w AS (PARTITION BY id ORDER BY anomesdia)
),
ranked AS (
  SELECT anomesdia, id, daily_return,
         row_number() OVER (PARTITION BY anomesdia ORDER BY abs(daily_return) DESC, id) AS rank
  FROM returns WHERE daily_return IS NOT NULL
)
SELECT anomesdia, rank::INTEGER AS rank, id, daily_return FROM ranked WHERE rank <= 10
"""

MARKET_CAP_RANK_CHANGES_SQL = """
WITH latest AS (
  SELECT lower(trim(id, ' ')) AS id, anomesdia, market_cap_rank,
         row_number() OVER (PARTITION BY lower(trim(id, ' ')), anomesdia
                            ORDER BY fetched_at DESC, seq DESC) AS rn
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL
    AND current_price IS NOT NULL AND market_cap_rank IS NOT NULL
)
SELECT id, anomesdia, market_cap_rank,
       lag(market_cap_rank) OVER w AS prev_rank,
       lag(market_cap_rank) OVER w - market_cap_rank AS rank_change
FROM latest WHERE rn = 1
WINDOW w AS (PARTITION BY id ORDER BY anomesdia)
"""

COIN_FIRST_LAST_SEEN_SQL = """
SELECT lower(trim(id, ' ')) AS id, min(anomesdia) AS first_day, max(anomesdia) AS last_day,
       count(DISTINCT anomesdia) AS days, count(DISTINCT seq) AS quotes
FROM staging_quotes
WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
GROUP BY 1
"""

MISSING_DAYS_PER_COIN_SQL = """
WITH d AS (
  SELECT DISTINCT lower(trim(id, ' ')) AS id, strptime(anomesdia, '%Y%m%d')::DATE AS day
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
),
span AS (SELECT id, min(day) AS lo, max(day) AS hi FROM d GROUP BY id),
calendar AS (
  SELECT id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span
)
SELECT c.id, c.day AS missing_day FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.id = c.id AND d.day = c.day)
"""

PRICE_VOLATILITY_PER_COIN_SQL = f"""
WITH {_SILVER_DAILY},
r AS (
  SELECT id, CASE WHEN price > 0 AND lag(price) OVER w > 0 THEN ln(price / lag(price) OVER w) END AS r
  FROM daily WINDOW w AS (PARTITION BY id ORDER BY anomesdia)
)
SELECT id, count(r) AS returns, stddev_samp(r) AS volatility FROM r GROUP BY id
"""

MARKET_DOMINANCE_PER_DAY_SQL = """
WITH latest AS (
  SELECT lower(trim(id, ' ')) AS id, anomesdia, market_cap,
         row_number() OVER (PARTITION BY lower(trim(id, ' ')), anomesdia
                            ORDER BY fetched_at DESC, seq DESC) AS rn
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL
    AND current_price IS NOT NULL AND market_cap IS NOT NULL
)
SELECT anomesdia, id, market_cap,
       CASE WHEN sum(market_cap) OVER (PARTITION BY anomesdia) <> 0
            THEN market_cap / sum(market_cap) OVER (PARTITION BY anomesdia) END AS share
FROM latest WHERE rn = 1
"""

MARKET_TOTALS_PER_DAY_SQL = """
WITH latest AS (
  SELECT anomesdia, market_cap, total_volume,
         row_number() OVER (PARTITION BY lower(trim(id, ' ')), anomesdia
                            ORDER BY fetched_at DESC, seq DESC) AS rn
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
)
SELECT anomesdia, count(*) AS coins, TRY_CAST(sum(market_cap) AS BIGINT) AS total_market_cap,
       sum(total_volume) AS total_volume
FROM latest WHERE rn = 1 GROUP BY anomesdia
"""

INTRADAY_PRICE_STATS_SQL = """
WITH q AS (
  SELECT DISTINCT lower(trim(id, ' ')) AS id, anomesdia, seq, fetched_at, current_price
  FROM staging_quotes
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
)
SELECT id, anomesdia, count(*) AS quotes, avg(current_price) AS avg_price_usd,
       min(current_price) AS min_price_usd, max(current_price) AS max_price_usd,
       first(current_price ORDER BY fetched_at, seq) AS open_price,
       first(current_price ORDER BY fetched_at DESC, seq DESC) AS close_price
FROM q GROUP BY id, anomesdia
"""

FORWARD_FILL_DAILY_PRICES_SQL = f"""
WITH {_SILVER_DAILY},
span AS (SELECT id, min(day) AS lo, max(day) AS hi FROM daily GROUP BY id),
calendar AS (SELECT id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT c.id, c.day,
       last_value(d.price IGNORE NULLS) OVER (PARTITION BY c.id ORDER BY c.day
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
       d.price IS NULL AS filled
FROM calendar c LEFT JOIN daily d ON d.id = c.id AND d.day = c.day
"""

PRICE_TREND_PER_COIN_SQL = f"""
WITH {_SILVER_DAILY},
pts AS (SELECT id, (day - DATE '1970-01-01')::DOUBLE AS x, ln(price) AS y FROM daily WHERE price > 0),
fit AS (
  SELECT id, count(*) AS days, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(x) AS x_last
  FROM pts GROUP BY id HAVING count(*) >= 2
)
SELECT id, days, b AS slope_per_day, exp(a + b * (x_last + 1)) AS next_day_price FROM fit
"""

COIN_PRICE_RANGE_QUERY_SQL = """
SELECT id, count(DISTINCT anomesdia) AS days, min(min_price_usd) AS low, max(max_price_usd) AS high
FROM gold_history WHERE anomesdia BETWEEN '20250601' AND '20250630'
GROUP BY id
"""

# Gold of the staging rows: bronze dedupe, silver normalization, daily stats
# (rounding through DECIMAL so that ties go away from zero as in Spark).
DAILY_PRICE_SUMMARY_SQL = """
WITH bronze AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, anomesdia ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM staging_quotes
    WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL
  ) WHERE rn = 1
),
silver AS (
  SELECT lower(trim(id, ' ')) AS id, trim(name, ' ') AS name, lower(trim(symbol, ' ')) AS symbol,
         anomesdia,
         CASE WHEN current_price::VARCHAR IN ('nan', '-nan') THEN current_price
              ELSE round(TRY_CAST(current_price::VARCHAR AS DECIMAL(38, 18)), 4)::DOUBLE END AS current_price
  FROM bronze WHERE anomesdia IS NOT NULL
)
SELECT id, name, symbol, anomesdia, avg(current_price) AS avg_price_usd,
       min(current_price) AS min_price_usd, max(current_price) AS max_price_usd,
       count(*) AS records_count
FROM silver GROUP BY id, name, symbol, anomesdia
"""
