"""Change streams for customers, transactions, accounts and loans.

Each ``*_changes`` function is a stateless transform usable on a batch
DataFrame or on a streaming one; :func:`start_stream` wires a transform
between a file source and a checkpointed append sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.rules import days_between, first_match, flag, ts_lit
from ledgerlake.sources.schemas import column_names, struct_type

KEPT_CHANGES = ["insert", "update_postimage", "delete"]


def customer_changes(changes: DataFrame, as_of=None) -> DataFrame:
    """Cleaned customer change rows (inserts, post-images and deletes)."""
    rows = changes.where(F.col("_change_type").isin(*KEPT_CHANGES))
    return rows.select(
        "customer_id", "first_name", "last_name",
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        F.lower(F.trim("email")).alias("email"), "account_open_date", "credit_score",
        "annual_income", "customer_segment", F.col("_change_type").alias("cdc_operation"),
        F.col("_commit_timestamp").alias("cdc_timestamp"),
        F.col("_commit_version").alias("cdc_version"),
        days_between(ts_lit(as_of), F.col("account_open_date")).cast("int")
        .alias("customer_tenure_days"),
        flag((F.col("credit_score") >= 750) & (F.col("annual_income") >= 100000))
        .alias("is_high_value"),
        F.current_timestamp().alias("stream_processed_at"))


def transaction_changes(txns: DataFrame) -> DataFrame:
    """New transactions with time features and a first-match real-time risk score."""
    hour = F.hour("transaction_date")
    night = hour.between(0, 5)
    amount = F.col("amount")
    score = first_match((F.col("is_international") & (amount > 1000), 90),
                        (night & (amount > 500), 70), (F.col("fraud_score") > 0.7, 80),
                        otherwise=20)
    out = txns.select(*txns.columns, F.lit("insert").alias("cdc_operation"),
                      F.col("created_at").alias("cdc_timestamp"),
                      hour.alias("transaction_hour"),
                      F.dayofweek("transaction_date").isin(1, 7).alias("is_weekend"),
                      night.alias("is_night_transaction"), score.alias("realtime_risk_score"))
    return out.withColumns({
        "requires_immediate_review": F.col("realtime_risk_score") >= 80,
        "stream_processed_at": F.current_timestamp(),
    })


def account_changes(accounts: DataFrame, as_of=None) -> DataFrame:
    bal, minimum = F.col("balance"), F.col("minimum_balance")
    out = accounts.select(
        *accounts.columns, F.lit("insert").alias("cdc_operation"),
        days_between(ts_lit(as_of), F.col("account_open_date")).cast("int")
        .alias("account_age_days"),
        (bal < minimum).alias("is_low_balance"), (bal < 0).alias("is_overdrawn"))
    level = first_match((F.col("is_overdrawn"), "Critical"), (F.col("is_low_balance"), "High"),
                        (bal < 2 * minimum, "Medium"), otherwise="Low")
    return out.withColumns({
        "balance_risk_level": level,
        "requires_alert": F.col("is_overdrawn") | (bal < 100),
        "stream_processed_at": F.current_timestamp(),
    })


def loan_changes(loans: DataFrame) -> DataFrame:
    dpd = F.col("days_past_due")
    out = loans.select(
        *loans.columns, F.lit("insert").alias("cdc_operation"),
        first_match((dpd >= 90, "Severe"), (dpd >= 60, "Serious"), (dpd >= 30, "Moderate"),
                    (dpd > 0, "Early"), otherwise="Current").alias("delinquency_severity"),
        ((dpd > 90) | (F.col("missed_payments") >= 3) | F.col("is_default"))
        .alias("default_risk_flag"))
    return out.withColumns({
        "collections_priority": first_match((F.col("default_risk_flag"), "High"),
                                            (dpd > 30, "Medium"), otherwise="Low"),
        "stream_processed_at": F.current_timestamp(),
    })


# ------------------------------------------------------------------ wiring

def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None,
                max_bytes: str | None = None) -> DataFrame:
    """Incremental file source with the table's declared schema and a rate limit."""
    reader = spark.readStream.schema(struct_type(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader.parquet(path)


def read_change_stream(spark: SparkSession, path: str, from_version: int = 0,
                       max_files: int | None = None) -> DataFrame:
    """Customer change feed as a stream, from a starting commit version."""
    stream = read_stream(spark, path, "customer_cdc", max_files)
    return stream.where(F.col("_commit_version") >= F.lit(from_version))


def start_stream(df: DataFrame, target: str, checkpoint: str, trigger_seconds: int | None = None,
                 available_now: bool = False, partition_by: list[str] | None = None,
                 query_name: str | None = None, file_format: str = "parquet"):
    """Checkpointed append of ``df`` to files at ``target``.

    The file sink records committed batches in its own log next to the
    checkpoint, so a restart neither loses nor repeats rows.
    """
    writer = (df.writeStream.format(file_format).outputMode("append")
                .option("checkpointLocation", checkpoint).option("path", target))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()


# Triggers of the change streams, in seconds.
TRIGGERS = {"customers": 30, "transactions": 10, "accounts": 30, "loans": 60}


def stream_customers(spark: SparkSession, source: str, target: str, checkpoint: str,
                     as_of=None, max_files: int | None = None, available_now: bool = False):
    df = customer_changes(read_change_stream(spark, source, 0, max_files), as_of)
    return start_stream(df, target, checkpoint, TRIGGERS["customers"], available_now)


def stream_transactions(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = False):
    df = transaction_changes(read_stream(spark, source, "bank_transactions", max_files))
    df = df.withColumn("transaction_day", F.to_date("transaction_date"))
    return start_stream(df, target, checkpoint, TRIGGERS["transactions"], available_now,
                        partition_by=["transaction_day"])


def stream_accounts(spark: SparkSession, source: str, target: str, checkpoint: str,
                    as_of=None, max_files: int = 200, available_now: bool = False):
    df = account_changes(read_stream(spark, source, "accounts", max_files), as_of)
    return start_stream(df, target, checkpoint, TRIGGERS["accounts"], available_now)


def stream_loans(spark: SparkSession, source: str, target: str, checkpoint: str,
                 max_files: int | None = None, available_now: bool = False):
    df = loan_changes(read_stream(spark, source, "loans", max_files))
    return start_stream(df, target, checkpoint, TRIGGERS["loans"], available_now)


def customer_columns() -> list[str]:
    return column_names("customers")


# ------------------------------------------------------- current-state upserts

def _versions(spark: SparkSession, target: str) -> list[int]:
    """Committed versions (folders with a success marker) of a current-state table."""
    from ledgerlake.sources.tables import list_names, path_exists
    return sorted(int(n[2:]) for n in list_names(spark, target)
                  if n.startswith("v=") and path_exists(spark, f"{target}/{n}/_SUCCESS"))


def current_state_path(spark: SparkSession, target: str) -> str | None:
    """Folder of the live rows in the newest committed version of a current-state table."""
    v = _versions(spark, target)
    return f"{target}/v={v[-1]}/is_deleted=false" if v else None


def upsert_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Merge one micro-batch of changes into the current-state table.

    The new state is written to ``v=<batch_id + 1>`` from the newest version
    before this batch, never to the folder being read; a replayed batch id
    rewrites the same folder with the same rows, so replays are harmless.
    Deleted keys stay, apart from the live rows, so an older update that
    comes later doesn't bring them back.
    """
    from ledgerlake.operators.history import apply_changes_batch
    spark = batch.sparkSession
    older = [v for v in _versions(spark, target) if v <= batch_id]
    state = spark.read.parquet(f"{target}/v={older[-1]}") if older else None
    new = apply_changes_batch(batch, state, keep_deleted=True)
    # A dynamic overwrite, which a session may have as its default, leaves no success marker.
    (new.write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("is_deleted").parquet(f"{target}/v={batch_id + 1}"))


def start_customer_upserts(spark: SparkSession, source: str, target: str, checkpoint: str,
                           max_files: int | None = None, max_bytes: str | None = None,
                           available_now: bool = False, trigger_seconds: int = 30):
    """Stream the customer change feed into a versioned current-state table."""
    changes = read_stream(spark, source, "customer_cdc", max_files, max_bytes)
    writer = (changes.writeStream.option("checkpointLocation", checkpoint)
                     .foreachBatch(lambda df, bid: upsert_batch(df, bid, target)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()
