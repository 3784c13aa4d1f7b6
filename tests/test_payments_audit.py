"""Payment rules, status history and audit range joins against brute force."""

from __future__ import annotations

import datetime as _dt
import os

import pandas as pd
from pyspark.sql import functions as F

from ledgerlake.operators import audit, payments

UTC = _dt.timezone.utc


def test_payment_rules_match_brute_force(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "instant_payments.parquet"))
    got = payments.payment_fraud_rules(raw).toPandas().set_index("transaction_id")
    p = raw.dropDuplicates(["transaction_id"]).select(
        "transaction_id", "originator_account_id", "beneficiary_account_number", "initiated_at",
        "amount").toPandas()
    p["amount"] = p["amount"].astype(float)
    p["t"] = pd.to_datetime(p["initiated_at"], utc=True)
    for _, r in p.iterrows():
        same = p[p.originator_account_id == r.originator_account_id]
        n = ((same.t >= r.t - pd.Timedelta(seconds=3600)) & (same.t <= r.t)).sum() \
            if pd.notna(r.t) else 0
        pair = same[same.beneficiary_account_number == r.beneficiary_account_number]
        first = pair.sort_values(["t", "transaction_id"], na_position="first").iloc[0]
        rules = []
        if r.amount > 10000:
            rules.append("LARGE_AMOUNT")
        if n > 5:
            rules.append("VELOCITY")
        if first.transaction_id == r.transaction_id and r.amount > 5000:
            rules.append("NEW_BENEFICIARY")
        if pd.notna(r.t) and r.t.hour <= 5 and r.amount > 1000:
            rules.append("NIGHT")
        g = got.loc[r.transaction_id]
        assert list(g.triggered_rules) == rules, r.transaction_id
        assert g.payments_last_hour == n


def test_suspicious_activity_matches_brute_force(spark, sf001):
    a = spark.read.parquet(os.path.join(sf001, "audit_log.parquet"))
    u = spark.read.parquet(os.path.join(sf001, "auth_log.parquet"))
    now = _dt.datetime(2025, 1, 1, tzinfo=UTC)
    got = audit.suspicious_activity(a, u, now).toPandas().set_index("audit_id")
    ev = a.dropDuplicates(["audit_id"]).where(
        (F.col("event_timestamp") >= F.lit(now - _dt.timedelta(days=7)))
        & (F.col("event_timestamp") < F.lit(now))).toPandas()
    logins = u.toPandas()
    want = {}
    for _, r in ev.iterrows():
        m = logins[(logins.user_email == r.user_email)
                   & (logins.event_timestamp >= r.event_timestamp - pd.Timedelta(hours=1))
                   & (logins.event_timestamp <= r.event_timestamp)]
        sus = bool(m.is_suspicious.fillna(False).any())
        reasons = []
        if r.rows_returned == r.rows_returned and r.rows_returned > 10000:
            reasons.append("LARGE_RESULT")
        if r.event_severity == "CRITICAL":
            reasons.append("CRITICAL_EVENT")
        if sus:
            reasons.append("SUSPICIOUS_LOGIN")
        if r.pii_accessed is True and pd.Timestamp(r.event_timestamp).hour <= 5:
            reasons.append("NIGHT_PII_ACCESS")
        if reasons:
            want[r.audit_id] = (", ".join(reasons), m.risk_score.max() if len(m) else None)
    assert set(got.index) == set(want)
    for k, (reasons, risk) in want.items():
        assert got.loc[k, "reasons"] == reasons
        if risk is None or risk != risk:
            assert got.loc[k, "max_login_risk"] != got.loc[k, "max_login_risk"] \
                or got.loc[k, "max_login_risk"] is None
        else:
            assert abs(got.loc[k, "max_login_risk"] - risk) < 1e-9
