"""Operational views over the step log of the weekly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.tables import read_table

# The steps of a weekly run, in the order they execute.
STEP_ORDER = ["ingest", "bronze", "catalog", "silver", "gold"]


def _status():
    return F.upper(F.col("status"))


def _seconds(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def run_health(steps: DataFrame) -> DataFrame:
    """Per run: span, outcome, failing step, attempts and retries."""
    st = _status()
    failed = F.max(F.when(st != "SUCCEEDED",
                          F.struct(F.col("started_at"), F.col("attempt_id"),
                                   st.alias("status"), F.col("step"))))
    runs = steps.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.when(F.count(F.when(F.col("finished_at").isNull(), 1)) == 0,
               F.max("finished_at")).alias("finished_at"),
        F.max((st == "RUNNING").cast("int")).alias("_running"),
        F.max(((st == "SUCCEEDED") & (F.col("step") == "gold")).cast("int")).alias("_done"),
        failed.alias("_failed"),
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("step").alias("_steps"))
    outcome = (F.when(F.col("_running") == 1, F.lit("RUNNING"))
                .when(F.col("_done") == 1, F.lit("SUCCEEDED"))
                .otherwise(F.col("_failed.status")))
    failed_step = F.when((F.col("_running") == 0) & (F.col("_done") == 0), F.col("_failed.step"))
    return runs.select(
        "run_id", "started_at", "finished_at",
        _seconds(F.col("finished_at"), F.col("started_at")).alias("duration_s"),
        outcome.alias("outcome"), failed_step.alias("failed_step"), "attempts",
        (F.col("attempts") - F.col("_steps")).alias("retries"))


def restart_plan(steps: DataFrame, order: list[str] = STEP_ORDER) -> DataFrame:
    """For each stopped or failed run, the first step not done and all steps left."""
    st = _status()
    runs = steps.groupBy("run_id").agg(
        F.max((st == "RUNNING").cast("int")).alias("_running"),
        F.max(((st == "SUCCEEDED") & (F.col("step") == order[-1])).cast("int")).alias("_done"),
        F.collect_set(F.when(st == "SUCCEEDED", F.col("step"))).alias("_ok"))
    todo = F.filter(F.array(*[F.lit(s) for s in order]),
                    lambda s: ~F.array_contains(F.col("_ok"), s))
    return (runs.where((F.col("_running") == 0) & (F.col("_done") == 0))
                .select("run_id", todo.alias("todo"))
                .select("run_id", F.element_at("todo", 1).alias("restart_from"), "todo"))


def step_duration_stats(steps: DataFrame) -> DataFrame:
    """Median, 95th percentile (linear interpolation) and maximum duration of
    each step's successful attempts."""
    ok = steps.where((_status() == "SUCCEEDED") & F.col("finished_at").isNotNull())
    dur = _seconds(F.col("finished_at"), F.col("started_at"))
    return (ok.select("step", dur.alias("d")).groupBy("step").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.percentile("d", 0.5).alias("median_s"),
        F.percentile("d", 0.95).alias("p95_s"),
        F.max("d").alias("max_s")))


def run_run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_health(read_table(spark, base_dir, "step_runs"))


def run_restart_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return restart_plan(read_table(spark, base_dir, "step_runs"))


def run_step_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return step_duration_stats(read_table(spark, base_dir, "step_runs"))
