"""Audit-trail analytics over the data-access and authentication logs.

Audit rows may be delivered twice; every job first keeps one row per
``audit_id`` (a partial aggregate, so repeats collapse map-side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.rules import first_match, flag, joined_reasons, ts_lit


def unique_audit(audit: DataFrame) -> DataFrame:
    return audit.dropDuplicates(["audit_id"])


def _window(df: DataFrame, ts: str, as_of, interval: str) -> DataFrame:
    now = ts_lit(as_of)
    return df.where((F.col(ts) >= now - F.expr(f"INTERVAL {interval}")) & (F.col(ts) < now))


def pii_type(prefix: str = "") -> F.Column:
    """The most sensitive kind of PII an event touched."""
    return first_match((F.col(prefix + "contains_ssn"), "SSN"),
                       (F.col(prefix + "contains_credit_card"), "CREDIT_CARD"),
                       (F.col(prefix + "contains_account_number"), "ACCOUNT_NUMBER"),
                       otherwise="OTHER_PII")


def recent_log_events(audit: DataFrame, auth: DataFrame, as_of=None, hours: int = 24,
                      k: int = 100) -> DataFrame:
    recent = _window(unique_audit(audit), "event_timestamp", as_of, f"{int(hours)} HOURS")
    a = recent.select(F.lit("audit").alias("source"), F.col("audit_id").alias("event_id"),
                      "event_timestamp", "user_email", "event_type", "success")
    sus = (auth.where(flag(F.col("is_suspicious")) & (F.col("event_timestamp") < ts_lit(as_of)))
               .orderBy(F.col("event_timestamp").desc(), F.col("auth_id").desc()).limit(k))
    s = sus.select(F.lit("auth_suspicious").alias("source"), F.col("auth_id").alias("event_id"),
                   "event_timestamp", "user_email", "event_type", "success")
    return a.unionByName(s).orderBy(F.col("event_timestamp").desc(), "source", "event_id")


def recent_pii_access(audit: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    reads = _window(unique_audit(audit), "event_timestamp", as_of, f"{int(days)} DAYS")
    return reads.where(flag(F.col("pii_accessed"))).select(
        "audit_id", "event_timestamp", "user_email", "user_role", "table_name", "column_names",
        pii_type().alias("pii_type"))


def failed_login_attempts(auth: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    failed = _window(auth, "event_timestamp", as_of, f"{int(days)} DAYS") \
        .where(F.col("success") == F.lit(False))
    return failed.select("auth_id", "event_timestamp", "user_email", "event_type",
                         "failure_reason", "ip_address", "country", "failed_attempts_count",
                         "risk_score").orderBy(F.col("risk_score").desc_nulls_last(),
                                               F.col("event_timestamp").desc(), "auth_id")


def suspicious_activity(audit: DataFrame, auth: DataFrame, as_of=None, days: int = 7,
                        lookback_s: int = 3600) -> DataFrame:
    """Audit events that are large, critical, after a risky login or night PII reads.

    The login lookup is a range join (same user, login in [t - 1 h, t]).  It
    is run as an equi-join on (user, hour bucket): each login is placed in
    its own bucket and the next one, so a busy user is split by hour instead
    of landing whole in one task.
    """
    events = _window(unique_audit(audit), "event_timestamp", as_of, f"{int(days)} DAYS")
    def bucket(c):
        return F.floor(F.unix_timestamp(c) / F.lit(lookback_s)).cast("long")
    ev = events.select("audit_id", "user_email", F.col("event_timestamp").alias("_t"),
                       bucket(F.col("event_timestamp")).alias("_b"))
    logins = auth.select(F.col("user_email").alias("_u"), F.col("event_timestamp").alias("_a"),
                         "risk_score", "is_suspicious",
                         bucket(F.col("event_timestamp")).alias("_ab"))
    logins = logins.select("*", F.explode(F.array(F.col("_ab"), F.col("_ab") + 1)).alias("_b2"))
    pairs = ev.join(logins, (ev.user_email == logins._u) & (ev._b == logins._b2)
                    & (logins._a >= ev._t - F.expr(f"INTERVAL {int(lookback_s)} SECONDS"))
                    & (logins._a <= ev._t))
    per_event = pairs.groupBy("audit_id").agg(
        F.max("risk_score").alias("max_login_risk"),
        F.bool_or(F.coalesce(F.col("is_suspicious"), F.lit(False))).alias("suspicious_login"))
    j = events.join(per_event, "audit_id", "left").withColumn(
        "suspicious_login", flag(F.col("suspicious_login")))
    large = flag(F.col("rows_returned") > 10000)
    critical = flag(F.col("event_severity") == "CRITICAL")
    night = flag(F.col("pii_accessed") & F.hour("event_timestamp").between(0, 5))
    kept = j.where(large | critical | F.col("suspicious_login") | night)
    return kept.select(
        "audit_id", "event_timestamp", "user_email", "event_type", "table_name", "rows_returned",
        "event_severity", "max_login_risk", "suspicious_login",
        joined_reasons(", ", (large, "LARGE_RESULT"), (critical, "CRITICAL_EVENT"),
                       (F.col("suspicious_login"), "SUSPICIOUS_LOGIN"),
                       (night, "NIGHT_PII_ACCESS")).alias("reasons"))


def audit_anomalies(audit: DataFrame, max_queries: int = 100, max_rows: int = 100000,
                    max_tables: int = 20) -> DataFrame:
    per_hour = unique_audit(audit).groupBy(
        "user_email", F.date_trunc("hour", "event_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("query_count"),
        F.sum(F.coalesce(F.col("rows_returned"), F.lit(0))).cast("bigint").alias("total_rows"),
        F.count_distinct("table_name").alias("distinct_tables"))
    q = F.col("query_count") > max_queries
    r = F.col("total_rows") > max_rows
    t = F.col("distinct_tables") > max_tables
    return per_hour.where(q | r | t).select(
        "user_email", "hour_start", "query_count", "total_rows", "distinct_tables",
        joined_reasons(", ", (q, "QUERY_VOLUME"), (r, "ROW_VOLUME"), (t, "TABLE_BREADTH"))
        .alias("reasons"),
        F.lit("ANOMALY_DETECTED").alias("event_type"), F.lit("HIGH").alias("event_severity"))


def pii_access_statistics(audit: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    reads = _window(unique_audit(audit), "event_timestamp", as_of, f"{int(days)} DAYS") \
        .where(flag(F.col("pii_accessed")))
    return reads.groupBy(F.to_date("event_timestamp").alias("access_date"), "user_role").agg(
        F.count(F.lit(1)).alias("access_count"),
        F.count_distinct("user_email").alias("unique_users"),
        F.sum("rows_returned").cast("bigint").alias("total_rows"),
        F.count_if(F.col("contains_ssn")).alias("ssn_access_count"),
        F.count_if(F.col("contains_credit_card")).alias("credit_card_access_count"),
        F.count_if(F.col("contains_account_number")).alias("account_number_access_count"))


def access_kpis(audit: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    ev = _window(unique_audit(audit), "event_timestamp", as_of, f"{int(hours)} HOURS")
    pii = flag(F.col("pii_accessed"))
    return ev.agg(
        F.lit(int(hours)).alias("hours_covered"),
        F.count_if(pii).alias("pii_reads"),
        F.count_distinct(F.when(pii, F.col("user_email"))).alias("pii_users"),
        F.avg(F.when(pii, F.col("rows_returned"))).alias("avg_pii_rows"),
        F.count_if(F.col("event_severity") == "CRITICAL").alias("critical_events"),
        F.count_if(F.col("event_severity") == "HIGH").alias("high_events"),
        F.count_if(F.col("success") == F.lit(False)).alias("failed_events"))


def excessive_pii_users(audit: DataFrame, as_of=None, hours: int = 24, k: int = 10,
                        limit: int = 50) -> DataFrame:
    ev = _window(unique_audit(audit), "event_timestamp", as_of, f"{int(hours)} HOURS") \
        .where(flag(F.col("pii_accessed")))
    per_user = ev.groupBy("user_email").agg(F.count(F.lit(1)).alias("pii_reads"))
    order = [F.col("pii_reads").desc(), F.col("user_email").asc()]
    top = per_user.orderBy(*order).limit(k)
    # k rows: numbering them needs no distribution.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_email", "pii_reads", (F.col("pii_reads") > limit).alias("is_excessive"))


def pii_access_trends(audit: DataFrame, as_of=None, hours: int = 168) -> DataFrame:
    ev = _window(unique_audit(audit), "event_timestamp", as_of, f"{int(hours)} HOURS") \
        .where(flag(F.col("pii_accessed")))
    hour = F.date_format(F.date_trunc("hour", "event_timestamp"), "yyyy-MM-dd HH:00")
    breakdowns = F.array(
        F.struct(F.lit("hour").alias("breakdown"), hour.alias("value")),
        F.struct(F.lit("role").alias("breakdown"), F.col("user_role").alias("value")),
        F.struct(F.lit("pii_type").alias("breakdown"), pii_type().alias("value")))
    return ev.select(F.inline(breakdowns)).groupBy("breakdown", "value").agg(
        F.count(F.lit(1)).alias("access_count"))


# Retention policy: days each log is kept.
RETENTION_DAYS = {"auth_log": 365, "audit_log": 2555}


def apply_retention(audit: DataFrame, auth: DataFrame, as_of=None,
                    policy: dict | None = None) -> DataFrame:
    policy = policy or RETENTION_DAYS
    now = ts_lit(as_of)

    def tag(df, name, id_col):
        days = int(policy[name])
        return df.select(F.lit(name).alias("log_name"), F.col(id_col).alias("event_id"),
                         "event_timestamp",
                         flag(F.col("event_timestamp") >= now - F.expr(f"INTERVAL {days} DAYS"))
                         .alias("kept"))
    return tag(unique_audit(audit), "audit_log", "audit_id").unionByName(
        tag(auth.dropDuplicates(["auth_id"]), "auth_log", "auth_id"))


def retained_rows(log: DataFrame, as_of=None, days: int = 2555) -> DataFrame:
    """The rows of one log that the policy keeps (the rewritten log)."""
    return log.where(F.col("event_timestamp") >= ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))


GDPR_EVENTS = ["GDPR_ERASURE", "GDPR_ACCESS_REQUEST", "GDPR_RECTIFICATION"]


def gdpr_audit_trail(audit: DataFrame, k: int = 50) -> DataFrame:
    ev = unique_audit(audit).where(F.col("event_type").isin(*GDPR_EVENTS))
    order = [F.col("event_timestamp").desc(), F.col("audit_id").desc()]
    top = ev.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "audit_id", "event_timestamp", "user_email", "event_type", "table_name",
                      "success", "query_text")


# ------------------------------------------------------------ log shaping

def log_data_access(events: DataFrame) -> DataFrame:
    """Shape table-read events as audit rows.

    ``events``: event_id, event_timestamp, user_email, user_role, table_name,
    column_names, rows_returned, pii_accessed.  Reads are SELECT events of
    category DATA_ACCESS kept LONG_TERM; a read that touched PII is HIGH and
    GDPR-relevant, any other read LOW.
    """
    pii = flag(F.col("pii_accessed"))
    return events.select(
        F.col("event_id").alias("audit_id"), "event_timestamp",
        F.to_date("event_timestamp").alias("event_date"), "user_email", "user_role",
        F.lit("SELECT").alias("event_type"), F.lit("DATA_ACCESS").alias("event_category"),
        F.when(pii, "HIGH").otherwise("LOW").alias("event_severity"), "table_name",
        "column_names", "rows_returned", pii.alias("pii_accessed"),
        F.lit(True).alias("success"), F.lit("LONG_TERM").alias("retention_category"),
        pii.alias("gdpr_relevant"), pii.alias("requires_compliance_review"))


#: Columns that hold personal data, and its kind.
SENSITIVE_COLUMNS = {
    "ssn_last_4": "SSN", "email": "EMAIL", "phone": "PHONE", "address": "ADDRESS",
    "first_name": "NAME", "last_name": "NAME", "full_name": "NAME", "date_of_birth": "DOB",
    "account_number": "ACCOUNT_NUMBER", "card_number": "CREDIT_CARD",
}


def log_sensitive_access(audit: DataFrame) -> DataFrame:
    """One row for each audit event and sensitive column that it read, with its lawful basis."""
    kinds = F.create_map(*[F.lit(x) for pair in SENSITIVE_COLUMNS.items() for x in pair])
    listed = F.array_distinct(F.transform("column_names", F.lower))
    sensitive = F.filter(listed, lambda c: F.coalesce(c.isin(*SENSITIVE_COLUMNS), F.lit(False)))
    events = unique_audit(audit.where("pii_accessed")).select("*", F.explode(sensitive).alias(
        "column_name"))
    return events.select(
        "audit_id", F.col("event_timestamp").alias("access_timestamp"), "user_email", "user_role",
        "table_name", "column_name",
        F.element_at(kinds, F.col("column_name")).alias("pii_type"),
        F.col("rows_returned").cast("long").alias("record_count"),
        F.lit("LEGITIMATE_INTEREST").alias("gdpr_lawful_basis"),
        F.lit(False).alias("data_subject_notified"))


def log_modifications(changes: DataFrame) -> DataFrame:
    """One row for each value that the change feed of the customer master changed.

    Inserts and deletes give one row for the whole customer, with column
    ``*``.  An update compares its images column by column, null equal to
    null alone; a missing image counts as all null.
    """
    skipped = {"customer_id", "updated_at", "_change_type", "_commit_version",
               "_commit_timestamp"}
    columns = [c for c in changes.columns if c not in skipped]

    def text(c: str):
        if changes.schema[c].dataType.typeName() == "timestamp":
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return F.col(c).cast("string")

    image = F.struct(F.col("_commit_timestamp").alias("at"), F.struct(*columns).alias("exact"),
                     F.struct(*[text(c).alias(c) for c in columns]).alias("text"))

    def of(kind: str):
        return F.first(F.when(F.col("_change_type") == kind, image), ignorenulls=True)

    commits = changes.groupBy("customer_id", F.col("_commit_version").alias("commit_version")).agg(
        of("insert").alias("insert"), of("delete").alias("delete"),
        of("update_preimage").alias("old"), of("update_postimage").alias("new"))

    def entry(kind: str, column: str, old, new, at):
        return F.struct(F.lit(kind).alias("operation_type"), F.lit(column).alias("column_name"),
                        old.cast("string").alias("old_value"), new.cast("string").alias("new_value"),
                        at.alias("modification_timestamp"))

    nothing = F.lit(None)
    at = F.coalesce("new.at", "old.at")
    entries = [F.when(F.col(kind).isNotNull(), entry(kind.upper(), "*", nothing, nothing,
                                                     F.col(f"{kind}.at")))
               for kind in ("insert", "delete")]
    entries += [F.when(~F.col(f"old.exact.{c}").eqNullSafe(F.col(f"new.exact.{c}")),
                       entry("UPDATE", c, F.col(f"old.text.{c}"), F.col(f"new.text.{c}"), at))
                for c in columns]
    return commits.select("customer_id", "commit_version", F.inline(F.array_compact(
        F.array(*entries))))


def log_authentication(events: DataFrame) -> DataFrame:
    """Login events: a failure is suspicious with risk 75, a success has risk 10."""
    ok = flag(F.col("success"))
    return events.select(
        "auth_id", "event_timestamp", "user_email", "event_type", "ip_address",
        ok.alias("success"), (~ok).alias("is_suspicious"),
        F.when(ok, 10.0).otherwise(75.0).alias("risk_score"))
