"""Reference SQL (DuckDB dialect) for quote lineage, relative prices, forecast
features, period reports and coin lookups."""

_VALID = "id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND current_price IS NOT NULL"
_QUOTES = "(SELECT * FROM staging_quotes QUALIFY row_number() OVER (PARTITION BY seq) = 1)"
_USABLE = f"""SELECT seq, fetched_at, anomesdia, lower(trim(id, ' ')) AS id, current_price AS price FROM {_QUOTES}
  WHERE {_VALID} AND current_price::VARCHAR NOT IN ('nan', '-nan', 'inf', '-inf') AND current_price > 0"""

QUOTE_LINEAGE_SQL = f"""
WITH q AS (SELECT *, {_VALID} AS ok FROM {_QUOTES}),
w AS (SELECT *, first_value(struct_pack(s := seq, i := id, n := name, y := symbol))
               OVER (PARTITION BY id, anomesdia ORDER BY fetched_at DESC, seq DESC) AS won FROM q WHERE ok)
SELECT seq, anomesdia, CASE WHEN won.s = seq THEN 'published' ELSE 'displaced' END AS outcome, won.s AS winner_seq,
       lower(trim(won.i, ' ')) AS gold_id, trim(won.n, ' ') AS gold_name, lower(trim(won.y, ' ')) AS gold_symbol FROM w
UNION ALL SELECT seq, anomesdia, 'invalid', NULL, NULL, NULL, NULL FROM q WHERE NOT ok
"""

PRICES_IN_LEAD_COIN_SQL = f"""
WITH q AS ({_USABLE}),
led AS (SELECT fetched_at, price FROM q WHERE id = 'aurelix'
        QUALIFY row_number() OVER (PARTITION BY fetched_at ORDER BY seq DESC) = 1)
SELECT q.seq, q.fetched_at, q.id, q.price AS price_usd, led.fetched_at AS lead_fetched_at, led.price AS lead_price_usd,
       q.price / led.price AS price_in_lead
FROM q ASOF LEFT JOIN led ON q.fetched_at >= led.fetched_at WHERE q.id <> 'aurelix'
"""

FORECAST_FEATURES_DAILY_SQL = f"""
WITH d AS (SELECT id, anomesdia, strptime(anomesdia, '%Y%m%d')::DATE AS day, avg(price) AS price FROM ({_USABLE}) GROUP BY ALL),
r AS (SELECT d.*, ln(d.price / a.price) AS return_1d, ln(d.price / b.price) AS return_7d, ln(d.price / c.price) AS return_30d
      FROM d LEFT JOIN d a ON a.id = d.id AND a.day = d.day - 1 LEFT JOIN d b ON b.id = d.id AND b.day = d.day - 7
      LEFT JOIN d c ON c.id = d.id AND c.day = d.day - 30)
SELECT r.id, r.anomesdia, r.price, r.return_1d, r.return_7d, r.return_30d,
       stddev_samp(r.return_1d) OVER (PARTITION BY r.id ORDER BY r.day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS volatility_30d,
       avg(r.return_1d) OVER (PARTITION BY r.day) AS market_return_1d, n.return_1d AS next_return_1d
FROM r LEFT JOIN r n ON n.id = r.id AND n.day = r.day + 1
"""

PRICE_REPORT_BY_PERIOD_SQL = f"""
WITH q AS (SELECT lower(trim(id, ' ')) AS id, anomesdia AS d, current_price AS price FROM {_QUOTES}
           WHERE {_VALID} AND current_price::VARCHAR NOT IN ('nan', '-nan')),
p AS (SELECT *, d[1:4] AS period FROM q UNION ALL SELECT *, d[1:4] || '-' || d[5:6] FROM q
      UNION ALL SELECT *, d[1:4] || '-Q' || ((d[5:6]::INT + 2) // 3) FROM q)
SELECT id, period, count(DISTINCT d) AS days, count(*) AS records_count, avg(price) AS avg_price_usd,
       min(price) AS min_price_usd, max(price) AS max_price_usd FROM p GROUP BY id, period
"""

COIN_HISTORY_LOOKUP_SQL = "SELECT * FROM staging_quotes WHERE lower(trim(id, ' ')) = 'aurelix'"
