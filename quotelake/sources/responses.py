"""Recorded market-list responses: gate, parse and profile them.

A response row is ``(response_id, page, fetched_at, status, body)``.  Bodies
are parsed once per row with Spark's JSON-to-VARIANT parser, which keeps the
JSON kind of every value (so integers, decimals, strings, objects, arrays,
JSON null and absent fields stay distinguishable) and runs JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.columns import day_key
from quotelake.sources.tables import DAY, read_table

# Payload fields of a coin record and the types they land as.
RECORD_FIELDS = [
    ("id", "string"),
    ("symbol", "string"),
    ("name", "string"),
    ("current_price", "double"),
    ("market_cap", "bigint"),
    ("market_cap_rank", "bigint"),
    ("total_volume", "double"),
    ("price_change_percentage_24h", "double"),
    ("last_updated", "string"),
]
SPARKLINE_TYPE = "struct<price: array<double>>"
# Fields profiled by the schema-drift report, in report order.
PROFILED_FIELDS = ["id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
                   "total_volume", "price_change_percentage_24h", "last_updated",
                   "sparkline", "roi"]
KINDS = ["integer", "number", "string", "object", "array", "null", "missing"]
OK_STATUS = 200
#: Bytes from which a body is split into records before they are parsed, as one
#: VARIANT value has a size limit.
LARGE = 32 * 1024 * 1024


def spread(responses: DataFrame) -> DataFrame:
    """Spread responses over at least as many partitions as the cluster has
    cores, so the JSON parse (the costly part) runs in parallel even when the
    input is a single file.  Streams keep their own partitioning."""
    if responses.isStreaming:
        return responses
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() >= cores:
        return responses
    return responses.repartition(cores, "response_id")


def decode(responses: DataFrame) -> DataFrame:
    """Add ``_valid`` (whether the body is valid JSON)
    and ``_records`` (the top-level array, NULL when the body is not one).

    Only status-200 bodies are parsed; error pages are never touched.  Input
    that is already decoded passes through unchanged.  Spark's parser stops at
    the end of the first value, so text after it shows only inside brackets:
    a body is valid if it parses both as an element and as a field, which no
    text that closes either of them early does.  A repeated key is valid JSON;
    its last value counts.  Bodies of ``LARGE`` bytes or more are split into the
    texts of their records first; an element that is a string is NULL there.
    """
    if "_records" in responses.columns:
        return responses
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    responses = spread(responses)
    in_array, in_object = F.concat(F.lit("["), "body", F.lit("]")), F.concat(F.lit('{"b":'), "body", F.lit("}"))
    ok, large = F.col("status") == OK_STATUS, F.octet_length("body") >= LARGE
    parsed = F.when(ok & ~large & F.try_parse_json(in_object).isNotNull(), F.try_parse_json(in_array))
    # A body closed early leaves more than one element, or an object that isn't complete.
    whole = (F.size(F.from_json(in_array, "array<string>")) == 1) & (
        F.from_json(in_object, "b string", {"mode": "PERMISSIVE"})["b"].isNotNull() | (F.trim("body") == "null"))
    texts = F.when(F.regexp_like("body", F.lit(r"^\s*\[")), F.from_json("body", "array<string>"))
    valid = F.when(ok & large, F.coalesce(whole, F.lit(False))).otherwise(F.col("_json").isNotNull())
    records = F.when(ok & large & F.col("_valid"), F.transform(texts, F.try_parse_json)).otherwise(
        F.try_variant_get("_json", "$[0]", "array<variant>"))
    return (responses.withColumn("_json", parsed).withColumn("_valid", valid)
            .withColumn("_records", records).drop("_json"))


def _outcome(d: DataFrame) -> tuple[Column, Column, Column]:
    """``accepted``, ``reason`` and ``records`` of decoded responses."""
    accepted = F.col("_records").isNotNull()
    reason = (F.when(F.col("status") != OK_STATUS, F.lit("status"))
               .when(~F.col("_valid"), F.lit("malformed"))
               .when(~accepted, F.lit("not_array")))
    records = F.when(accepted, F.size("_records")).cast("int")
    return accepted.alias("accepted"), reason.alias("reason"), records.alias("records")


def gate_responses(responses: DataFrame) -> DataFrame:
    """Classify every response: accepted, or rejected with a reason.

    Accepted means status 200 and a body that is a JSON array (an empty one
    included).  Reasons are checked in order: ``status``, ``malformed``,
    ``not_array``.  Rejected rows keep their body; accepted ones do not.
    """
    d = decode(responses)
    accepted, reason, records = _outcome(d)
    return d.select("response_id", "status", accepted, reason, records,
                    F.when(F.col("_records").isNull(), F.col("body")).alias("body"))


def accepted_records(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of every accepted response: ``pos`` and ``_record``."""
    keep = keep or ["response_id", "page", "fetched_at"]
    d = decode(responses).where(F.col("_records").isNotNull())
    return d.select(*keep, F.posexplode("_records").alias("pos", "_record"))


def record_field(name: str, type_: str, record: str = "_record") -> Column:
    """A payload field cast to ``type_``; missing, JSON null or uncastable give NULL."""
    return F.try_variant_get(record, f"$.{name}", type_).alias(name)


def parse_snapshots(responses: DataFrame) -> DataFrame:
    """Typed coin rows from accepted responses, sparkline points included."""
    recs = accepted_records(responses, ["response_id", "fetched_at"])
    return recs.select(
        "response_id", F.col("pos").cast("int").alias("pos"), "fetched_at",
        *[record_field(n, t) for n, t in RECORD_FIELDS],
        F.try_variant_get("_record", "$.sparkline.price", "array<double>").alias("sparkline_price"))


def staging_rows(responses: DataFrame) -> DataFrame:
    """Rows to land in staging: typed core fields pinned before landing, the
    ingestion day of the fetch, the nested sparkline, and ``payload`` (the
    whole record as JSON text) so fields the layers do not name survive."""
    recs = accepted_records(responses)
    return recs.select(
        "response_id", F.col("pos").cast("int").alias("pos"), "page", "fetched_at",
        day_key("fetched_at").alias(DAY),
        *[record_field(n, t) for n, t in RECORD_FIELDS],
        F.try_variant_get("_record", "$.sparkline", SPARKLINE_TYPE).alias("sparkline"),
        F.to_json("_record").alias("payload"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that land nothing, with status, reason and body."""
    return gate_responses(responses).where(~F.col("accepted")).select(
        "response_id", "status", "reason", "body")


def _kind_label(present: Column, kind: Column, text: Column) -> Column:
    """JSON kind of one value from its VARIANT type name and its text.

    VARIANT normalizes '5.0' to an integral decimal, so integral decimals are
    told apart by the number's text: only digits means written as an integer.
    """
    integral = F.regexp_like(kind, F.lit(r"^DECIMAL\(\d+,0\)$"))
    return (F.when(~present, F.lit("missing"))
             .when(kind == "VOID", F.lit("null"))
             .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
             .when(integral & F.regexp_like(text, F.lit(r"^-?[0-9]+$")), F.lit("integer"))
             .when(kind.isin("DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.lit("number"))
             .when(kind == "STRING", F.lit("string"))
             .when(kind.startswith("OBJECT"), F.lit("object"))
             .when(kind.startswith("ARRAY"), F.lit("array")))


def schema_drift_report(responses: DataFrame, fields: list[str] = PROFILED_FIELDS) -> DataFrame:
    """Per accepted, non-empty response and field: how often each JSON kind occurs.

    Empty and rejected bodies explode to no elements, so they give no rows.  An
    element that is no object has all fields missing.
    """
    d = (decode(responses)
         .select("response_id", "_records",
                 F.from_json("body", "array<string>").alias("_texts")))
    # Both arrays come from one parse of the body each and are walked in step.
    recs = (d.select("response_id", F.explode(F.arrays_zip("_records", "_texts")).alias("z"))
             .select("response_id", F.col("z._records").alias("_record"),
                     F.from_json("z._texts", "map<string,string>").alias("_text")))
    probes = recs.select("response_id", *[c for f in fields for c in (
        F.variant_get("_record", f"$.{f}", "variant").isNotNull().alias(f"p_{f}"),
        F.schema_of_variant(F.variant_get("_record", f"$.{f}", "variant")).alias(f"k_{f}"),
        F.col("_text")[f].alias(f"t_{f}"))])
    kinds = probes.select("response_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"),
                 _kind_label(F.col(f"p_{f}"), F.col(f"k_{f}"), F.col(f"t_{f}")).alias("kind"))
        for f in fields])).alias("fk"))
    return kinds.groupBy("response_id", F.col("fk.field").alias("field")).agg(
        *[F.count(F.when(F.col("fk.kind") == k, 1)).alias(f"n_{k}") for k in KINDS])


def response_status_daily(responses: DataFrame) -> DataFrame:
    """Responses per UTC call day, status and outcome, with records landed."""
    d = decode(responses)
    accepted, _, records = _outcome(d)
    rows = d.select(day_key("fetched_at").alias("day"), "status", accepted, records)
    return rows.groupBy("day", "status", "accepted").agg(
        F.count(F.lit(1)).alias("responses"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"))


def run_gate_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate_responses(read_table(spark, base_dir, "api_responses"))


def run_parse_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_snapshots(read_table(spark, base_dir, "api_responses"))


def run_schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_drift_report(read_table(spark, base_dir, "api_responses"))


def run_response_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return response_status_daily(read_table(spark, base_dir, "api_responses"))
