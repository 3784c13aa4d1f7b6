"""Loading raw files into bronze tables, and table sinks.

Raw files are read as they are and then conformed to the declared schema:
a missing column becomes NULL and a value that cannot be cast becomes NULL
(``try_cast``) instead of failing the load.  Rows that break a NOT NULL or
domain rule are split off to a quarantine with the rule that failed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.dedupe import one_per_id
from ledgerlake.session import ensure_utc
from ledgerlake.sources.schemas import struct_type


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, casting leniently; a ``load_id`` stays."""
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            src = F.col(field.name)
            cols.append((src if df.schema[field.name].dataType == field.dataType
                         else src.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *[c for c in ("load_id",) if c in have])


def read_load(spark: SparkSession, source: str) -> DataFrame:
    """Raw files with the id of the file that each row came from.

    The id changes with the file's time, so a folder that is emptied and
    filled again under the same names gives new ids.
    """
    ensure_utc(spark)
    file = F.concat_ws(" ", F.col("_metadata.file_path"),
                       F.col("_metadata.file_modification_time").cast("string"))
    rows = spark.read.parquet(source)
    return rows.select(*rows.columns, F.left(F.sha2(file, 256), F.lit(16)).alias("load_id"))


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    ensure_utc(spark)
    return conform(spark.read.parquet(path), struct_type(table))


def split_rules(df: DataFrame, rules: list[tuple[str, F.Column]]) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) where quarantined carries the first failed rule."""
    failed = None
    for name, ok in rules:
        cond = ~F.coalesce(ok, F.lit(False))
        failed = F.when(cond, F.lit(name)) if failed is None else failed.when(cond, F.lit(name))
    tagged = df.withColumn("_failed_rule", failed)
    accepted = tagged.where(F.col("_failed_rule").isNull()).drop("_failed_rule")
    quarantined = tagged.where(F.col("_failed_rule").isNotNull()) \
                        .withColumnRenamed("_failed_rule", "failed_rule")
    return accepted, quarantined


def not_null_rules(cols: list[str]) -> list[tuple[str, F.Column]]:
    return [(f"{c}_not_null", F.col(c).isNotNull()) for c in cols]


# ------------------------------------------------------------ transactions

TRANSACTION_REQUIRED = ["transaction_id", "account_id", "customer_id"]


def bronze_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (with ``transaction_day``) and quarantined rows."""
    ok, bad = split_rules(conform(raw, struct_type("bank_transactions")),
                          not_null_rules(TRANSACTION_REQUIRED))
    return ok.withColumn("transaction_day", F.to_date("transaction_date")), bad


def load_bronze_transactions(spark: SparkSession, source: str, target: str,
                             quarantine: str) -> DataFrame:
    """Load raw transaction files into a bronze table partitioned by day.

    Rows are kept by day and raw file, so loading the same files again replaces
    what they gave before, and other files add their rows to days that are
    already there.
    """
    return write_load(*bronze_transactions(read_load(spark, source)), target, quarantine,
                      "transaction_day")


# --------------------------------------------------------- instant payments

PAYMENT_REQUIRED = ["transaction_id", "payment_network", "network_transaction_id",
                    "message_type", "originator_account_id", "originator_name",
                    "originator_account_number", "originator_routing_number", "beneficiary_name",
                    "beneficiary_account_number", "beneficiary_routing_number", "end_to_end_id",
                    "amount"]
# Payment networks accepted by the loader.
PAYMENT_NETWORKS = ["RTP", "FEDNOW", "SEPA_INSTANT", "UPI"]


def bronze_instant_payments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    rules = not_null_rules(PAYMENT_REQUIRED) + [
        ("payment_network_known", F.col("payment_network").isin(*PAYMENT_NETWORKS))]
    ok, bad = split_rules(conform(raw, struct_type("instant_payments")), rules)
    ok = one_per_id(ok, "transaction_id").withColumn("payment_date", F.to_date("initiated_at"))
    return ok, bad


def load_instant_payments(spark: SparkSession, source: str, target: str,
                          quarantine: str) -> DataFrame:
    """Load raw payment messages into a bronze table by day and file, as transactions are."""
    return write_load(*bronze_instant_payments(read_load(spark, source)), target, quarantine,
                      "payment_date")


# ---------------------------------------------------------------- audit log

AUDIT_REQUIRED = ["audit_id", "event_timestamp", "user_email", "event_type", "success"]


def audit_rows_to_append(raw: DataFrame, existing: DataFrame | None = None
                         ) -> tuple[DataFrame, DataFrame]:
    """Rows this load appends (each audit_id once, none already stored)."""
    ok, bad = split_rules(conform(raw, struct_type("audit_log")), not_null_rules(AUDIT_REQUIRED))
    day = F.to_date("event_timestamp")
    ok = ok.withColumn("event_date", F.when(F.col("event_date").isNull()
                                            | (F.col("event_date") != day), day)
                                       .otherwise(F.col("event_date")))
    ok = one_per_id(ok, "audit_id")
    if existing is not None:
        ok = ok.join(existing.select("audit_id"), "audit_id", "left_anti")
    return ok, bad


def load_audit_log(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Append new audit events once each, partitioned by event date."""
    from ledgerlake.session import checkpoint_dir
    from ledgerlake.sources.tables import path_exists
    ensure_utc(spark)
    checkpoint_dir(spark)
    existing = spark.read.parquet(target) if path_exists(spark, target) else None
    ok, bad = audit_rows_to_append(spark.read.parquet(source), existing)
    # The anti join reads the target being appended to: materialise the new
    # rows first (in the shared checkpoint folder) so the write does not
    # race its own input.
    ok = ok.checkpoint(eager=True) if existing is not None else ok
    ok.write.mode("append").partitionBy("event_date").parquet(target)
    bad.write.mode("append").parquet(quarantine)
    return ok


# -------------------------------------------------------------------- sinks

def write_overwrite(df: DataFrame, target: str) -> None:
    df.write.mode("overwrite").parquet(target)


def write_append(df: DataFrame, target: str) -> None:
    """Append run-stamped rows; readers use ``mergeSchema`` for new columns."""
    df.write.mode("append").option("mergeSchema", "true").parquet(target)


def write_partitions(df: DataFrame, target: str, by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (idempotent re-runs)."""
    # Rebalancing keeps a partition's rows together but splits those too large for one task.
    (df.hint("rebalance", *[F.col(c) for c in by])
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).parquet(target))


def write_load(accepted: DataFrame, rejected: DataFrame, target: str, quarantine: str,
               day: str) -> DataFrame:
    """Store rows under the ids of their files; returns the whole table without these ids."""
    write_partitions(accepted, target, [day, "load_id"])
    write_partitions(rejected, quarantine, ["load_id"])
    return accepted.sparkSession.read.parquet(target).drop("load_id")


#: Ranges that each clustering key is cut into, as a power of two, and rows sampled to find them.
KEY_BITS, SAMPLE_ROWS = 6, 20_000


def curve_place(df: DataFrame, by: list[str]) -> F.Column:
    """Place of each row on a curve that keeps rows near in every one of several keys.

    Each key is cut into ranges of about equal numbers of rows, found in a
    sample, and the bits of the range numbers are interleaved (a Z-order).
    Null comes first.
    """
    share = min(1.0, SAMPLE_ROWS / max(df.count(), 1))
    sample = df.select(*by).sample(share, 7).collect()
    place = F.lit(0)
    for n, key in enumerate(by):
        values = sorted(row[key] for row in sample if row[key] is not None)
        cuts = sorted({values[len(values) * i >> KEY_BITS] for i in range(1, 1 << KEY_BITS)}) \
            if values else []
        kind = df.schema[key].dataType
        number = F.size(F.filter(F.array(*[F.lit(c).cast(kind) for c in cuts]),
                                 lambda cut: cut <= F.col(key))) if cuts else F.lit(0)
        for bit in range(KEY_BITS):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(1),
                                        bit * len(by) + n)
    return place


def cluster_rows(df: DataFrame, by: list[str], files: int | None = None) -> DataFrame:
    """Deal rows to files so that a filter on any of the keys needs few of them."""
    # Without a number of files, adaptive execution sizes them by the data.
    return (df.withColumn("_place", curve_place(df, by))
              .repartitionByRange(*([files] if files else []), "_place", *by)
              .sortWithinPartitions("_place", *by).drop("_place"))


def write_for_lookups(df: DataFrame, target: str, by: list[str],
                      files: int | None = None) -> None:
    """Rewrite rows into files that serve lookups by any one of several keys."""
    cluster_rows(df, by, files).write.mode("overwrite").parquet(target)


def write_clustered(df: DataFrame, target: str, by: list[str],
                    files: int | None = None) -> None:
    """Rewrite rows into range-clustered files so a lookup by the first key reads few files."""
    by_range = [F.col(c) for c in by]
    (df.repartitionByRange(*([files] if files else []), *by_range)
       .sortWithinPartitions(*by)
       .write.mode("overwrite").parquet(target))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def conform_table(df: DataFrame, schema: StructType, defaults: dict | None = None,
                  required: list[str] | None = None, checks: dict | None = None,
                  generated: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a table's declared schema and rules to incoming rows.

    Columns are cast leniently to ``schema``; ``defaults`` fill NULLs
    (column -> literal); ``generated`` columns are computed from SQL
    expressions (for example an account total as available + pending);
    rows violating ``required`` (NOT NULL) or ``checks`` (name -> SQL
    predicate) go to the second frame with the first rule they broke.
    """
    out = conform(df, schema)
    for col, value in (defaults or {}).items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(
            schema[col].dataType)))
    for col, expr in (generated or {}).items():
        out = out.withColumn(col, F.expr(expr).cast(schema[col].dataType)
                             if col in schema.fieldNames() else F.expr(expr))
    rules = not_null_rules(required or []) + [(name, F.expr(pred))
                                              for name, pred in (checks or {}).items()]
    return split_rules(out, rules) if rules else (out, out.where(F.lit(False)))
