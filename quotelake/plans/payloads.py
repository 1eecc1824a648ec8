"""Responses landed with every field they carry, and read back as one table.

The market API changes its mind about types: a price of exactly 5 dollars comes
as a whole number, an optional object is null for months.  Each response lands in
the types found in it alone, so nothing is lost or guessed at that point; reading
the history widens every field to a type for all its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.columns import day_key
from quotelake.functions.types import storable, with_leaves
from quotelake.plans.versions import DayStore
from quotelake.session import new_run_dir
from quotelake.sources.responses import decode
from quotelake.sources.tables import DAY, read_table

KEYS = ["response_id", "pos", "fetched_at"]


def typed_records(responses: DataFrame) -> DataFrame:
    """One row per element of every accepted response: the keys, the landing day,
    ``text`` (its JSON, null unless it is an object) and ``types``, Spark's name for
    the types of all objects of that response."""
    both = F.arrays_zip(F.col("_records").alias("value"), F.from_json("body", "array<string>").alias("text"))
    each = (decode(responses).where(F.col("_records").isNotNull())
            .select("response_id", "fetched_at", F.posexplode(both).alias("pos", "element")))
    record = F.when(F.schema_of_variant("element.value").startswith("OBJECT"), F.col("element.value"))
    types = F.schema_of_variant_agg(record).over(Window.partitionBy("response_id"))
    # The digits of a number don't matter, only whether it has a fraction or exponent.
    return each.select(*KEYS, day_key("fetched_at").alias(DAY), F.when(record.isNotNull(), F.col("element.text")).alias("text"),
                       F.regexp_replace(types, r"DECIMAL\(\d+,\d+\)(?=[,>])", "DOUBLE").alias("types"))


def record_type(types: str) -> T.DataType:
    """The type of a response's records from Spark's name for it.  Fields that
    mix text with other kinds are text; those never filled stay void."""
    kind = T.DataType.fromDDL(types.replace("OBJECT<", "STRUCT<"))
    return with_leaves(kind, lambda t: T.StringType() if isinstance(t, T.VariantType) else t)


def land_payloads(responses: DataFrame, store: DayStore) -> int:
    """Add the records of accepted responses to a store, with all their fields.

    Responses of equal types are written together, so there are as many writes as
    there are kinds of responses.  Empty and rejected ones land nothing.  Returns the
    store's newest version.
    """
    path = new_run_dir(store.spark, "payload-records")
    typed_records(responses).withColumn("kind", F.sha2("types", 256)).write.partitionBy("kind").parquet(path)
    records = store.spark.read.schema(f"response_id long, pos int, fetched_at timestamp, {DAY} string, text string,"
                                      " types string, kind string").parquet(path)
    version = store.latest()
    for kind, types in records.select("kind", "types").distinct().orderBy("kind").collect():
        found = record_type(types)
        stored = with_leaves(found, storable)
        record = F.from_json("text", stored) if isinstance(stored, T.StructType) else F.lit(None).cast(stored)
        rows = records.where(F.col("kind") == kind).select(*KEYS, DAY, record.alias("record"))
        held = T.StructType([T.StructField("record", found) if f.name == "record" else f for f in rows.schema])
        version = store.write(rows, append=True, held=held)
    return version


def read_payloads(store: DayStore, days: list[str] | None = None) -> DataFrame:
    """Landed records as one table: the keys, then every field found in any record.

    A field is BIGINT if all its numbers are whole, DOUBLE if not, text if it has
    text beside other kinds or no value at all; objects and lists follow the same
    rule inside.  A missing field, a JSON null and an empty object are null.
    """
    rows = store.read(days)
    if "record" not in rows.columns:
        return rows
    fields = ["record.*"] if isinstance(rows.schema["record"].dataType, T.StructType) else []
    return rows.select(*KEYS, *fields)


def run_typed_payload_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all recorded responses with their own types and read them as one table."""
    store = DayStore(spark, new_run_dir(spark, "payloads"))
    land_payloads(read_table(spark, base_dir, "api_responses"), store)
    return read_payloads(store)
