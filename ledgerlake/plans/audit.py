"""Audit-trail analytics jobs."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import audit
from ledgerlake.session import scratch_path
from ledgerlake.sources.stored import StoredTables
from ledgerlake.sources.tables import BankTables


def recent_log_events(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Audit events of the last 24 hours and the latest 100 suspicious logins."""
    t = BankTables(spark, source_dir)
    return audit.recent_log_events(t.audit_log, t.auth_log, as_of)


def recent_pii_access(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """PII reads of the last 30 days typed by the most sensitive data touched."""
    return audit.recent_pii_access(BankTables(spark, source_dir).audit_log, as_of)


def failed_login_attempts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Failed authentications of the last 7 days, riskiest first."""
    return audit.failed_login_attempts(BankTables(spark, source_dir).auth_log, as_of)


def suspicious_activity(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Large, critical, post-risky-login or night-time PII audit events of 7 days."""
    t = BankTables(spark, source_dir)
    return audit.suspicious_activity(t.audit_log, t.auth_log, as_of)


def audit_anomalies(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Users over the hourly query, row or table limits, as anomaly events."""
    return audit.audit_anomalies(BankTables(spark, source_dir).audit_log)


def pii_access_statistics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Daily PII read statistics by role over 7 days."""
    return audit.pii_access_statistics(BankTables(spark, source_dir).audit_log, as_of)


def access_kpis(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """One row of access KPIs over the last 24 hours."""
    return audit.access_kpis(BankTables(spark, source_dir).audit_log, as_of)


def excessive_pii_users(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Top ten users by PII reads in 24 hours, flagged above fifty."""
    return audit.excessive_pii_users(BankTables(spark, source_dir).audit_log, as_of)


def pii_access_trends(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """PII reads of the last week by hour, role and PII type."""
    return audit.pii_access_trends(BankTables(spark, source_dir).audit_log, as_of)


def apply_retention(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Audit and authentication rows split into kept and expired."""
    t = BankTables(spark, source_dir)
    return audit.apply_retention(t.audit_log, t.auth_log, as_of)


def gdpr_audit_trail(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The latest 50 erasure, access and rectification audit events."""
    return audit.gdpr_audit_trail(BankTables(spark, source_dir).audit_log)


def sensitive_access_log(spark: SparkSession, source_dir: str, as_of=None,
                         folder: str | None = None) -> DataFrame:
    """Log who read which sensitive column; returns the whole log.

    The log is the table sensitive_access in ``folder``, by default a new one
    under the shared checkpoint folder.  Rows already there are skipped.
    """
    rows = audit.log_sensitive_access(BankTables(spark, source_dir).audit_log)
    return _logged(spark, "sensitive_access", rows, ["audit_id", "column_name"],
                   "access_timestamp", folder)


def data_modification_log(spark: SparkSession, source_dir: str, as_of=None,
                          folder: str | None = None) -> DataFrame:
    """Log which column of which customer changed, from what to what; returns the whole log.

    It is stored as the sensitive access log is, as data_modifications.
    """
    rows = audit.log_modifications(BankTables(spark, source_dir).customer_cdc)
    return _logged(spark, "data_modifications", rows,
                   ["customer_id", "commit_version", "operation_type", "column_name"],
                   "modification_timestamp", folder)


def _logged(spark: SparkSession, name: str, rows: DataFrame, key: list[str], time: str,
            folder: str | None) -> DataFrame:
    stored = StoredTables(spark, folder or scratch_path(spark, f"logs-{uuid4().hex}"))
    added = stored.add_missing(name, rows.withColumn("log_day", F.to_date(time)), key, "log_day")
    return (stored.read(name) if stored.has(name) else added).drop("log_day")
