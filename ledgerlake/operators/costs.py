"""Compute-cost reporting over cluster usage records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.rules import ts_lit

# Hourly rates per node type: (platform units per hour, compute USD per hour).
NODE_RATES = [("i3.xlarge", 0.75, 0.312), ("i3.2xlarge", 1.50, 0.624),
              ("m5d.large", 0.50, 0.096), ("m5d.xlarge", 1.00, 0.192)]
DEFAULT_RATES = (1.0, 0.2)


def node_rates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NODE_RATES, "node_type string, unit_rate double, "
                                             "compute_rate double")


def usage_from_audit(audit: DataFrame) -> DataFrame:
    """Cluster sessions seen in the audit trail: per cluster, user and UTC day,
    the span from first to last event.  Node type and size are not recorded
    there, so they are NULL and 0 workers."""
    ev = audit.dropDuplicates(["audit_id"]).where(F.col("cluster_id").isNotNull())
    s = ev.groupBy("cluster_id", "user_email", F.to_date("event_timestamp").alias("usage_date")) \
          .agg(F.min("event_timestamp").alias("start_time"),
               F.max("event_timestamp").alias("end_time"))
    hours = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(3.6e9)
    return s.select("cluster_id", F.col("cluster_id").alias("cluster_name"),
                    F.lit(None).cast("string").alias("node_type"), "user_email", "start_time",
                    "end_time", hours.alias("duration_hours"),
                    F.lit(0).alias("num_workers"), "usage_date")


def cluster_usage_cost(usage: DataFrame, rates: DataFrame) -> DataFrame:
    """Unit and compute cost = hours x rate x (workers + 1); unknown nodes 1.0 and 0.2."""
    j = usage.join(F.broadcast(rates), "node_type", "left")
    nodes = F.coalesce(F.col("num_workers"), F.lit(0)) + 1
    unit = F.col("duration_hours") * F.coalesce("unit_rate", F.lit(DEFAULT_RATES[0])) * nodes
    comp = F.col("duration_hours") * F.coalesce("compute_rate", F.lit(DEFAULT_RATES[1])) * nodes
    return j.withColumns({"unit_cost": unit, "compute_cost": comp}).withColumn(
        "total_cost", F.col("unit_cost") + F.col("compute_cost")) \
        .drop("unit_rate", "compute_rate")


def _recent(costed: DataFrame, as_of, days: int) -> DataFrame:
    since = F.date_sub(F.to_date(ts_lit(as_of)), days)
    return costed.where(F.col("usage_date") >= since)


def cost_summary(costed: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    r = _recent(costed, as_of, days)
    return r.agg(F.coalesce(F.sum("unit_cost"), F.lit(0.0)).alias("total_unit_cost"),
                 F.coalesce(F.sum("compute_cost"), F.lit(0.0)).alias("total_compute_cost"),
                 F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost"),
                 F.coalesce(F.avg("duration_hours"), F.lit(0.0)).alias("avg_duration_hours"),
                 F.count_distinct("cluster_id").alias("unique_clusters"),
                 F.count_distinct("user_email").alias("unique_users"))


def top_cost_users(costed: DataFrame, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    r = _recent(costed, as_of, days)
    per = r.groupBy("user_email").agg(F.sum("total_cost").alias("total_cost"),
                                      F.count_distinct("cluster_id").alias("clusters_used"),
                                      F.sum("duration_hours").alias("total_hours"))
    return per.orderBy(F.col("total_cost").desc(), "user_email").limit(k)


def long_running_usage(costed: DataFrame, as_of=None, hours: float = 8.0, days: int = 7,
                       alert_over: int = 10) -> DataFrame:
    r = _recent(costed, as_of, days)
    return r.agg(F.count_if(F.col("duration_hours") > hours).alias("long_running_count"),
                 F.max("duration_hours").alias("max_duration_hours")).withColumn(
        "alert", F.col("long_running_count") > alert_over)
