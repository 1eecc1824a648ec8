"""Reference SQL (DuckDB dialect) for the response views.

A response is accepted when its status is 200 and its body is valid JSON
whose top level is an array.  Records are walked by position with
``json_extract(body, '$[i]')``.
"""

GATE_RESPONSES_SQL = """
WITH g AS (
  SELECT response_id, status, body,
         status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
           AS accepted
  FROM api_responses
)
SELECT response_id, status, coalesce(accepted, false) AS accepted,
       CASE WHEN status <> 200 THEN 'status' WHEN NOT json_valid(body) THEN 'malformed'
            WHEN NOT accepted THEN 'not_array' END AS reason,
       CASE WHEN accepted THEN json_array_length(body)::INTEGER END AS records,
       CASE WHEN NOT coalesce(accepted, false) THEN body END AS body
FROM g
"""

# One row per element of every accepted response, with its typed fields.
_RECORDS = """
accepted AS (
  SELECT * FROM api_responses
  WHERE status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
),
elements AS (
  SELECT response_id, page, fetched_at, pos, json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM accepted)
),
records AS (
  SELECT response_id, pos::INTEGER AS pos, page, fetched_at,
         strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS anomesdia,
         e ->> '$.id' AS id, e ->> '$.symbol' AS symbol, e ->> '$.name' AS name,
         TRY_CAST(e ->> '$.current_price' AS DOUBLE) AS current_price,
         TRY_CAST(e ->> '$.market_cap' AS BIGINT) AS market_cap,
         TRY_CAST(e ->> '$.market_cap_rank' AS BIGINT) AS market_cap_rank,
         TRY_CAST(e ->> '$.total_volume' AS DOUBLE) AS total_volume,
         TRY_CAST(e ->> '$.price_change_percentage_24h' AS DOUBLE) AS price_change_percentage_24h,
         e ->> '$.last_updated' AS last_updated,
         CASE WHEN json_type(e, '$.sparkline.price') = 'ARRAY'
              THEN json_transform(json_extract(e, '$.sparkline.price'), '["DOUBLE"]') END
           AS sparkline_price
  FROM elements
)"""

PARSE_SNAPSHOTS_SQL = f"""
WITH {_RECORDS}
SELECT response_id, pos, fetched_at, id, symbol, name, current_price, market_cap, market_cap_rank,
       total_volume, price_change_percentage_24h, last_updated, sparkline_price
FROM records
"""

INGEST_SNAPSHOTS_SQL = f"""
WITH {_RECORDS}
SELECT response_id, pos, page, fetched_at, anomesdia, id, symbol, name, current_price, market_cap,
       market_cap_rank, total_volume, price_change_percentage_24h, last_updated
FROM records
"""

RESPONSE_STATUS_DAILY_SQL = f"""
WITH g AS ({GATE_RESPONSES_SQL}),
d AS (SELECT response_id, strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS day FROM api_responses)
SELECT d.day, g.status, g.accepted, count(*) AS responses,
       coalesce(sum(g.records), 0)::BIGINT AS records
FROM g JOIN d USING (response_id) GROUP BY 1, 2, 3
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH accepted AS (
  SELECT * FROM api_responses
  WHERE status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
),
elements AS (
  SELECT response_id, json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM accepted)
),
fields AS (
  SELECT unnest(['id', 'symbol', 'name', 'current_price', 'market_cap', 'market_cap_rank',
                 'total_volume', 'price_change_percentage_24h', 'last_updated', 'sparkline',
                 'roi']) AS field
),
kinds AS (
  SELECT response_id, field,
         CASE json_type(e, '$.' || field)
           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer'
           WHEN 'DOUBLE' THEN 'number' WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' END AS kind,
         json_exists(e, '$.' || field) AS present
  FROM elements, fields
)
SELECT response_id, field,
       count(*) FILTER (WHERE present AND kind = 'integer') AS n_integer,
       count(*) FILTER (WHERE present AND kind = 'number') AS n_number,
       count(*) FILTER (WHERE present AND kind = 'string') AS n_string,
       count(*) FILTER (WHERE present AND kind = 'object') AS n_object,
       count(*) FILTER (WHERE present AND kind = 'array') AS n_array,
       count(*) FILTER (WHERE present AND kind = 'null') AS n_null,
       count(*) FILTER (WHERE NOT present) AS n_missing
FROM kinds GROUP BY response_id, field
"""
