"""Data-quality, monitoring, loading and compaction jobs."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.rules import ts_lit
from ledgerlake.operators import quality
from ledgerlake.operators.fraud import fraud_alerts
from ledgerlake.plans.common import Layers
from ledgerlake.session import scratch_path
from ledgerlake.sources import loaders
from ledgerlake.sources.schemas import PRIMARY_KEYS
from ledgerlake.sources.stored import StoredTables
from ledgerlake.sources.tables import BankTables, table_path

CORE_TABLES = ["customers", "accounts", "bank_transactions", "loans", "credit_cards"]
MONITORED_TABLES = CORE_TABLES + ["customer_cdc", "audit_log", "auth_log", "privacy_requests",
                                  "instant_payments", "crypto_transactions", "social_posts"]


def data_quality_report(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Row-count, null, freshness and uniqueness checks of the five core tables."""
    t = BankTables(spark, source_dir)
    return quality.quality_report({n: (t.table(n), PRIMARY_KEYS[n]) for n in CORE_TABLES}, as_of)


def check_referential_integrity(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Child keys without a parent across the core relations."""
    return quality.referential_integrity(BankTables(spark, source_dir))


def check_domain(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Range, pattern and allowed-value violations per rule."""
    return quality.domain_checks(BankTables(spark, source_dir))


def table_metrics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Rows, columns, stored bytes and latest timestamp of every monitored table."""
    return quality.table_metrics(spark, BankTables(spark, source_dir), MONITORED_TABLES, as_of)


def layer_coverage(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Share of bronze rows that reach silver per core entity."""
    layers = Layers(spark, source_dir, as_of)
    b = layers.bronze
    return quality.layer_coverage({
        "customers": (b.customers, layers.customers),
        "accounts": (b.accounts, layers.accounts),
        "bank_transactions": (b.bank_transactions, layers.transactions_lean),
        "loans": (b.loans, layers.loans),
        "credit_cards": (b.credit_cards, layers.cards),
    })


def business_kpis(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """One row of business KPIs: accounts, last-day activity, alerts and loans."""
    layers = Layers(spark, source_dir, as_of)
    alerts = fraud_alerts(layers.transactions, layers.customers, layers.accounts, as_of)
    return quality.business_kpis(layers.accounts, layers.transactions, alerts, layers.loans,
                                 as_of)


def platform_health(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Table health per layer and overall."""
    metrics = table_metrics(spark, source_dir, as_of).withColumn("layer", F.lit("bronze"))
    return quality.platform_health(metrics)


def load_bronze_transactions(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Raw transactions conformed to the declared schema, NOT NULL rows only, with a day."""
    raw = spark.read.parquet(table_path(source_dir, "bank_transactions"))
    accepted, _ = loaders.bronze_transactions(raw)
    return accepted


def load_instant_payments(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Raw payments conformed, checked, deduplicated and dated."""
    raw = spark.read.parquet(table_path(source_dir, "instant_payments"))
    accepted, _ = loaders.bronze_instant_payments(raw)
    return accepted


def load_audit_log(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Audit events a first load appends: valid rows, each audit_id once."""
    raw = spark.read.parquet(table_path(source_dir, "audit_log"))
    accepted, _ = loaders.audit_rows_to_append(raw)
    return accepted


def compact_transactions_table(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The silver transaction rows clustered on customer and on date.

    The returned plan is what :func:`ledgerlake.sources.loaders.write_for_lookups`
    writes; its rows equal the silver table's.
    """
    layers = Layers(spark, source_dir, as_of)
    cols = layers.bronze.bank_transactions.columns
    silver = layers.transactions_lean.select(*cols)
    return loaders.cluster_rows(silver, ["customer_id", "transaction_date"])


#: Monthly runs of the quality checks over 2024.
QUALITY_RUNS = [f"2024-{month:02}-01" for month in range(2, 13)] + ["2025-01-01"]


def quality_history(spark: SparkSession, source_dir: str, as_of=None,
                    run_times: list[str] | None = None, folder: str | None = None) -> DataFrame:
    """Quality checks of several runs, and whether each status changed since the run before.

    A run sees the rows that were updated before it.  Runs are kept in the
    table quality_runs of ``folder`` (by default a new one under the shared
    checkpoint folder), each once, however often it is made.
    """
    stored = StoredTables(spark, folder or scratch_path(spark, f"quality-{uuid4().hex}"))
    tables, reports = BankTables(spark, source_dir), []
    for time in run_times or QUALITY_RUNS:
        seen = {name: (tables.table(name).where((F.col("updated_at") < ts_lit(time))
                                                | F.col("updated_at").isNull()), PRIMARY_KEYS[name])
                for name in CORE_TABLES}
        reports.append(quality.quality_report(seen, time).withColumn(
            "run", F.date_format("run_at", "yyyy-MM-dd'T'HH-mm-ss'Z'")))
    stored.add_run("quality_runs", loaders.union_all(reports))
    return quality.status_changes(stored.read_history("quality_runs"))
