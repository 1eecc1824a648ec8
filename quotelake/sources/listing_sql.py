"""Reference SQL (DuckDB dialect) for the object-listing views.

A day partition is the first ``anomesdia=`` plus eight digits plus ``/``
anywhere in the key; the layer is the first path segment.
"""

DISCOVER_PARTITIONS_SQL = """
WITH o AS (
  SELECT split_part(path, '/', 1) AS layer, regexp_extract(path, 'anomesdia=(\\d{8})/', 1) AS day,
         bucket, size_bytes
  FROM layer_objects
)
SELECT layer, day AS anomesdia,
       min(bucket) || '/' || layer || '/anomesdia=' || day || '/' AS location,
       count(*) AS files, sum(size_bytes)::BIGINT AS bytes
FROM o WHERE day <> '' GROUP BY layer, day
"""

LAYER_STORAGE_USAGE_SQL = """
WITH o AS (
  SELECT split_part(path, '/', 1) AS layer, regexp_extract(path, 'anomesdia=(\\d{8})/', 1) AS day,
         size_bytes
  FROM layer_objects
  WHERE path LIKE '%.parquet' AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
    AND NOT contains(path, '/_temporary/')
)
SELECT layer, day AS anomesdia, count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE size_bytes < 1048576) AS small_files,
       sum(size_bytes) / count(*) AS avg_file_bytes
FROM o WHERE day <> '' GROUP BY layer, day
"""

UNPUBLISHED_DAYS_SQL = """
WITH d AS (
  SELECT DISTINCT split_part(path, '/', 1) AS layer,
         regexp_extract(path, 'anomesdia=(\\d{8})/', 1) AS day
  FROM layer_objects
),
pairs AS (
  SELECT * FROM (VALUES ('raw', 'bronze'), ('bronze', 'silver'), ('silver', 'gold')) p(layer, next_layer)
)
SELECT p.layer, p.next_layer, d.day AS anomesdia
FROM d JOIN pairs p ON d.layer = p.layer
WHERE d.day <> ''
  AND NOT EXISTS (SELECT 1 FROM d n WHERE n.layer = p.next_layer AND n.day = d.day)
"""

CATALOG_PARTITIONS_SQL = """
WITH o AS (
  SELECT split_part(path, '/', 1) AS layer, regexp_extract(path, 'anomesdia=(\\d{8})/', 1) AS day,
         bucket
  FROM layer_objects WHERE starts_with(path, 'silver/') OR starts_with(path, 'gold/')
)
SELECT CASE layer WHEN 'silver' THEN 'silver.coins' ELSE 'gold.coin_aggregates' END AS table_name,
       day AS anomesdia, min(bucket) || '/' || layer || '/anomesdia=' || day || '/' AS location
FROM o WHERE day <> '' GROUP BY layer, day
"""
