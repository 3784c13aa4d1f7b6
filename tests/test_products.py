"""Product-line rules against worked examples and brute-force checks."""

from __future__ import annotations

import datetime as _dt
import itertools
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import (
    advisory, altcredit, costs, custody, embedded, kyc, payments, registry, social,
)
from ledgerlake.plans import products

UTC = _dt.timezone.utc


def test_risk_profile_and_allocation_example(spark):
    answers = spark.createDataFrame(
        [("C1", 35, 15, "INTERMEDIATE", "HOLD_STEADY", "STABLE", True),
         ("C2", None, None, None, None, None, None)],
        "customer_id string, age int, time_horizon_years int, investment_experience string, "
        "market_drop_reaction string, income_stability string, has_emergency_fund boolean")
    out = {r.customer_id: r for r in advisory.target_allocation(
        advisory.investor_risk_profile(answers)).collect()}
    assert (out["C1"].risk_score, out["C1"].risk_tolerance) == (72, "AGGRESSIVE")
    assert out["C1"].stocks == pytest.approx(0.65)
    assert out["C1"].bonds == pytest.approx(0.245)
    assert out["C1"].cash == pytest.approx(0.0875)
    assert out["C1"].alternatives == pytest.approx(0.0175)
    # Defaults: age 30 -> 15, horizon 10 -> 10, then 5 + 0 + 0 = 30 -> CONSERVATIVE
    assert (out["C2"].risk_score, out["C2"].risk_tolerance) == (30, "CONSERVATIVE")


def test_optimiser_matches_grid_search_on_three_assets():
    rng = np.random.default_rng(1)
    rets = rng.normal([0.001, 0.0005, 0.0008], [0.02, 0.01, 0.015], size=(250, 3))
    mu, cov = rets.mean(axis=0), np.cov(rets, rowvar=False)
    w = advisory.max_sharpe_weights(mu, cov)
    assert w is not None and abs(w.sum() - 1) < 1e-9 and (w >= -1e-12).all() \
        and (w <= 0.4 + 1e-12).all()

    def sharpe(x):
        return x @ mu / np.sqrt(x @ cov @ x)
    best = max((np.array([a, b, 1 - a - b]) for a, b in itertools.product(
        np.linspace(0, 0.4, 81), repeat=2) if 0.2 - 1e-9 <= 1 - a - b <= 0.4 + 1e-9), key=sharpe)
    assert sharpe(w) >= sharpe(best) - 1e-6
    assert advisory.max_sharpe_weights(mu[:2], cov[:2, :2]) is None


def test_optimize_portfolios_per_group(spark):
    rng = np.random.default_rng(2)
    rows = []
    for day in range(60):
        d = _dt.date(2024, 1, 1) + _dt.timedelta(days=day)
        for sym, m in (("A", 0.001), ("B", 0.0002), ("C", 0.0006), ("D", 0.0004)):
            rows.append((sym, d, float(rng.normal(m, 0.01))))
    returns = spark.createDataFrame(rows, "asset_symbol string, return_date date, "
                                          "daily_return double")
    holdings = spark.createDataFrame([("P1", "A"), ("P1", "B"), ("P1", "C"), ("P2", "A"),
                                      ("P2", "D")], "portfolio_id string, asset_symbol string")
    out = advisory.optimize_portfolios(returns, holdings).toPandas()
    p1 = out[out.portfolio_id == "P1"]
    assert p1.feasible.all() and abs(p1.weight.sum() - 1) < 1e-6 and (p1.weight <= 0.4 + 1e-9).all()
    assert not out[out.portfolio_id == "P2"].feasible.any()


def test_alt_credit_worked_example(spark):
    rollup = spark.createDataFrame(
        [("C1", 1825, True, 0.04, 1500, 800, 250, "Analyst", 48, None, "BACHELORS", 1, 0.0,
          False, 0)],
        "customer_id string, account_age_days int, verification_status boolean, "
        "engagement_rate double, follower_count int, following_count int, post_count int, "
        "job_title string, employment_duration_months int, industry string, "
        "education_level string, platforms int, avg_sentiment double, distress_signals boolean, "
        "gambling_mentions int")
    comps = altcredit.alt_credit_components(rollup)
    r = altcredit.explain_credit_score(altcredit.alt_credit_score(comps)).first()
    assert [r.social, r.employment, r.education, r.footprint, r.network, r.sentiment] == \
        [80, 75, 70, 25, 60, 50]
    assert r.weighted_score == pytest.approx(64.0)
    assert (r.alt_credit_score, r.credit_tier) == (652, "NEAR_PRIME")
    assert list(r.positive_factors) == ["social", "employment", "education"]
    assert list(r.negative_factors) == ["footprint"] and r.primary_reason == "footprint"


def test_missing_data_counts_neither_for_nor_against(spark):
    known = {"social": 80.0, "footprint": 80.0, "sentiment": 80.0}
    schema = ", ".join(f"{c} double" for c in altcredit.COMPONENTS)
    row = tuple(known.get(c) for c in altcredit.COMPONENTS)
    rows = spark.createDataFrame([("C1", *row, False, 0)], f"customer_id string, {schema}, "
                                 "distress_signals boolean, gambling_mentions int")
    r = altcredit.explain_credit_score(altcredit.alt_credit_score(rows)).first()
    assert (r.weighted_score, r.alt_credit_score, r.credit_tier) == (80.0, 740, "PRIME")
    assert r.negative_factors == [] and r.primary_reason in known


def test_post_sentiment_counts_phrases_once(spark):
    # Made-up posts for the test.
    posts = spark.createDataFrame(
        [("P1", "pr", "C", "x", "Got a RAISE and a bonus! #blessed", None, 1, 1, 1, 1, None),
         ("P2", "pr", "C", "x", "the report says debt debt debt; cant pay", None, 1, 1, 1, 1, None),
         ("P3", "pr", "C", "x", "   ", None, 1, 1, 1, 1, None),
         ("P4", "pr", "C", "x", "#cantpay savings", None, 1, 1, 1, 1, None),
         ("P4", "pr", "C", "x", "#cantpay savings", None, 1, 1, 1, 1, None)],
        "post_id string, profile_id string, customer_id string, platform string, "
        "post_content string, post_type string, likes int, comments int, shares int, views int, "
        "posted_at timestamp")
    s = {r.post_id: (r.distress_count, r.positive_count, r.sentiment_label)
         for r in social.post_sentiment(posts).collect()}
    assert s == {"P1": (0, 2, "POSITIVE"), "P2": (3, 0, "NEGATIVE"), "P3": (0, 0, "NEUTRAL"),
                 "P4": (0, 1, "POSITIVE")}
    k = {r.post_id: list(r.financial_keywords) for r in social.financial_keywords(posts).collect()}
    assert k["P2"] == ["repo", "cant pay", "debt"] and k["P3"] == []


def test_kyc_decision_example_and_sanctions_hold(spark):
    checks = spark.createDataFrame(
        [("V1", "C1", 95.5, 92.3, 89.5, False, False, None, False, None),
         ("V2", "C2", 95.5, 92.3, 89.5, True, False, None, False, None),
         ("V3", "C3", 10.0, 10.0, 10.0, True, True, "HIGH", True, "HIGH")],
        "verification_id string, customer_id string, document_score double, "
        "face_match_score double, liveness_score double, is_sanctioned boolean, is_pep boolean, "
        "pep_level string, has_adverse_media boolean, adverse_media_severity string")
    out = {r.verification_id: r for r in kyc.kyc_decision(checks).collect()}
    assert out["V1"].kyc_score == pytest.approx(95.92)
    assert (out["V1"].verification_status, out["V1"].kyc_tier) == ("APPROVED", "TIER_3")
    assert (out["V2"].verification_status, out["V2"].kyc_tier) == ("REVIEW_REQUIRED", "TIER_1")
    assert (out["V3"].verification_status, out["V3"].kyc_tier) == ("REJECTED", None)
    assert out["V1"].biometric_verified


def test_cluster_cost_example(spark):
    usage = spark.createDataFrame([("c1", "i3.xlarge", "u", 2.5, 4, _dt.date(2024, 12, 30)),
                                   ("c2", "odd", "u", 1.0, 0, _dt.date(2024, 12, 30))],
                                  "cluster_id string, node_type string, user_email string, "
                                  "duration_hours double, num_workers int, usage_date date")
    out = {r.cluster_id: r for r in costs.cluster_usage_cost(usage, costs.node_rates(spark))
           .collect()}
    assert out["c1"].unit_cost == pytest.approx(9.375)
    assert out["c1"].compute_cost == pytest.approx(3.9)
    assert out["c1"].total_cost == pytest.approx(13.275)
    assert out["c2"].total_cost == pytest.approx(1.2)


def test_bnpl_instalments_sum_to_the_purchase(spark):
    p = spark.createDataFrame([("T1", "C", 400.0, _dt.datetime(2024, 1, 1, tzinfo=UTC)),
                               ("T2", "C", 100.01, _dt.datetime(2024, 1, 1, tzinfo=UTC))],
                              "transaction_id string, customer_id string, amount double, "
                              "transaction_date timestamp")
    out = embedded.bnpl_schedule(p).toPandas()
    t1 = out[out.transaction_id == "T1"]
    assert [float(x) for x in t1.instalment_amount] == [100.0] * 4
    assert sum(out[out.transaction_id == "T2"].instalment_amount) == Decimal("100.01")
    assert list(t1.due_date.astype(str)) == ["2024-01-01", "2024-01-15", "2024-01-29",
                                             "2024-02-12"]


def test_splits_and_revenue_repayment(spark):
    t = spark.createDataFrame([("T1", "M", 99.99)], "transaction_id string, merchant_id string, "
                                                    "amount double")
    shares = embedded.split_payments(t, 5.0, 1.0).toPandas()
    assert sum(shares.share_amount) == Decimal("99.99")
    fin = spark.createDataFrame([("M", 1000.0, 1.2, 10.0, _dt.date(2024, 1, 1))],
                                "merchant_id string, principal double, factor_rate double, "
                                "repayment_pct double, start_date date")
    sales = spark.createDataFrame([("M", _dt.date(2024, 1, d), 5000.0) for d in range(1, 5)],
                                  "merchant_id string, sale_date date, sales double")
    out = embedded.revenue_based_repayment(fin, sales).orderBy("sale_date").toPandas()
    assert list(out.repayment) == [500.0, 500.0, 200.0, 0.0]
    assert out.cumulative_repaid.iloc[-1] == pytest.approx(1200.0)


def test_ordered_withdrawals_refusal_consumes_nothing(spark):
    wallets = spark.createDataFrame(
        [("W1", "ACTIVE", Decimal("10"), Decimal("0"), True),
         ("W2", "FROZEN", Decimal("10"), Decimal("0"), True),
         ("W3", "ACTIVE", Decimal("10"), Decimal("0"), False)],
        "wallet_id string, wallet_status string, available_balance decimal(28,18), "
        "pending_balance decimal(28,18), kyc_verified boolean")
    t0 = _dt.datetime(2024, 1, 1, tzinfo=UTC)
    reqs = spark.createDataFrame(
        [("R1", "W1", "C", t0, Decimal("6")), ("R2", "W1", "C", t0 + _dt.timedelta(1),
                                               Decimal("5")),
         ("R3", "W1", "C", t0 + _dt.timedelta(2), Decimal("4")),
         ("R4", "W2", "C", t0, Decimal("1")), ("R5", "W3", "C", t0, Decimal("1"))],
        "transaction_id string, wallet_id string, customer_id string, initiated_at timestamp, "
        "amount decimal(38,18)")
    out = {r.transaction_id: (r.accepted, r.refusal_reason,
                              None if r.available_after is None else float(r.available_after))
           for r in custody.process_withdrawals(reqs, wallets).collect()}
    assert out["R1"] == (True, None, 4.0)
    assert out["R2"] == (False, "INSUFFICIENT_BALANCE", 4.0)
    assert out["R3"] == (True, None, 0.0)
    assert out["R4"][1] == "WALLET_NOT_ACTIVE" and out["R5"][1] == "KYC_NOT_VERIFIED"


def test_wallets_follow_the_newest_registry_extract(spark, scratch):
    # Wallets and requests are made up for the test.
    t0, t1 = (_dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2))
    ten, usd = Decimal("10"), Decimal("100")
    rows = [("W1", "C1", "COLD", "ACTIVE", ten, None, ten, usd, Decimal("50"), True, t0),
            ("W2", "C1", "HOT", "ACTIVE", ten, ten, ten, usd, usd, True, t0),
            ("W2", "C1", "HOT", "CLOSED", ten, ten, ten, usd, usd, True, t1),
            ("W3", "C1", "HOT", None, ten, ten, ten, usd, None, True, t1)]
    spark.createDataFrame(
        [r[:4] + ("BITCOIN", "BTC") + r[4:] for r in rows],
        "wallet_id string, customer_id string, wallet_type string, wallet_status string, "
        "blockchain string, currency string, available_balance decimal(38,18), "
        "pending_balance decimal(38,18), locked_balance decimal(38,18), "
        "balance_usd decimal(18,2), daily_withdrawal_limit_usd decimal(18,2), "
        "kyc_verified boolean, updated_at timestamp").write.parquet(
        f"{scratch}/crypto_wallets.parquet")
    spark.createDataFrame(
        [(f"T{k}", f"W{k}", "C1", "WITHDRAWAL", "PENDING", Decimal("1"), Decimal("60"), t1)
         for k in (1, 2, 3)],
        "transaction_id string, wallet_id string, customer_id string, transaction_type string, "
        "status string, amount decimal(38,18), amount_usd decimal(18,2), "
        "initiated_at timestamp").write.parquet(f"{scratch}/crypto_transactions.parquet")
    decided = {r.wallet_id: r.refusal_reason
               for r in products.wallet_custody_operations(spark, scratch).collect()}
    assert decided == {"W1": None, "W2": "WALLET_NOT_ACTIVE", "W3": "WALLET_NOT_ACTIVE"}
    within = {r.wallet_id: r.within_daily_limit
              for r in products.withdrawal_limits(spark, scratch).collect()}
    assert within == {"W1": False, "W2": True, "W3": False}
    wallets = custody.latest_wallets(spark.read.parquet(f"{scratch}/crypto_wallets.parquet"))
    owners = spark.createDataFrame([("C1", True)], "customer_id string, is_current boolean")
    held = custody.customer_crypto_holdings(wallets, owners).first()
    assert (held.wallets, held.total_usd, held.holdings[0].total_balance) == (1, usd, 20)


def test_merchant_settlement_law_and_business_days(spark):
    fri = _dt.datetime(2024, 5, 3, 12, tzinfo=UTC)
    t = spark.createDataFrame([("T1", "M1", fri, 100.0, "Completed", "Purchase"),
                               ("T2", "M1", fri, 50.0, "Completed", "Purchase"),
                               ("T3", "M1", fri, 70.0, "Failed", "Purchase")],
                              "transaction_id string, merchant_id string, "
                              "transaction_date timestamp, amount double, status string, "
                              "transaction_type string")
    for schedule, day in (("T+1", "2024-05-06"), ("T+2", "2024-05-07"),
                          ("WEEKLY", "2024-05-06")):
        r = payments.merchant_settlement(t, schedule).first()
        assert str(r.payout_date) == day and r.transaction_count == 2
        assert r.gross_amount == pytest.approx(r.total_fees + r.net_amount)
        assert r.total_fees == pytest.approx(3.20 + 1.75)


def test_pii_registry_reports(spark):
    tables = {"t1": spark.createDataFrame([("a@b.c", "123", 5)], "email string, ssn_last_4 string, "
                                                                  "n int"),
              "t2": spark.createDataFrame([(1.0,)], "balance double")}
    reg = registry.build_registry(registry.catalog_from_tables(tables))
    by_table = {r.table_name: r for r in registry.pii_columns_by_table(reg).collect()}
    assert by_table["t1"].highest_sensitivity == "CRITICAL"
    assert by_table["t1"].contains_special_category == "YES"
    assert by_table["t2"].contains_special_category == "NO"
    s = registry.pii_registry_summary(reg).first()
    assert (s.tables_with_pii, s.total_pii_columns, s.critical_columns) == (2, 3, 1)
