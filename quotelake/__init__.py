"""quotelake: a Spark-native market-quote lake.

Raw market-list API responses are landed as day-partitioned Parquet
(staging), validated and deduplicated (bronze), normalized (silver),
summarized into daily price statistics per coin (gold) and published as
Spark SQL tables.  Every step is a DataFrame transform; reads, writes and
catalog calls sit at the edges so the same operators serve batch jobs,
reruns, backfills and streams.
"""

__version__ = "0.1.0"
