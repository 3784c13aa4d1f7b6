"""Remaining rules: log shaping, investing follow-ups, partner and cost reports."""

from __future__ import annotations

import datetime as _dt

import pytest

from ledgerlake.operators import advisory, altcredit, audit, costs, partners

UTC = _dt.timezone.utc
T0 = _dt.datetime(2024, 12, 30, 3, tzinfo=UTC)


def test_log_shaping(spark):
    ev = spark.createDataFrame([(1, T0, "u@b.io", "CS", "t", ["email"], 5, True),
                                (2, T0, "u@b.io", "CS", "t", ["x"], 5, None)],
                               "event_id long, event_timestamp timestamp, user_email string, "
                               "user_role string, table_name string, column_names array<string>, "
                               "rows_returned long, pii_accessed boolean")
    rows = {r.audit_id: r for r in audit.log_data_access(ev).collect()}
    assert (rows[1].event_severity, rows[1].gdpr_relevant) == ("HIGH", True)
    assert (rows[2].event_severity, rows[2].gdpr_relevant) == ("LOW", False)
    assert rows[1].event_type == "SELECT" and rows[1].retention_category == "LONG_TERM"
    auth = spark.createDataFrame([(1, T0, "u", "LOGIN", "1.2.3.4", True),
                                  (2, T0, "u", "FAILED_LOGIN", "1.2.3.4", False)],
                                 "auth_id long, event_timestamp timestamp, user_email string, "
                                 "event_type string, ip_address string, success boolean")
    risk = {r.auth_id: (r.is_suspicious, r.risk_score)
            for r in audit.log_authentication(auth).collect()}
    assert risk == {1: (False, 10.0), 2: (True, 75.0)}


def test_rebalance_harvest_and_goals(spark):
    h = spark.createDataFrame(
        [("P", "VTI", 60.0, 50.0, 6000.0, -1500.0, _dt.date(2024, 1, 1)),
         ("P", "BND", 40.0, 50.0, 4000.0, 10.0, _dt.date(2024, 12, 20)),
         ("Q", "VOO", 50.0, 52.0, 5000.0, -2000.0, _dt.date(2024, 12, 20))],
        "portfolio_id string, asset_symbol string, current_allocation_percent double, "
        "target_allocation_percent double, market_value double, unrealized_gain_loss double, "
        "acquired_date date")
    need = {r.portfolio_id: r.needs_rebalance for r in advisory.rebalance_needed(h).collect()}
    assert need == {"P": True, "Q": False}
    trades = {(r.portfolio_id, r.asset_symbol): (r.action, r.trade_amount)
              for r in advisory.rebalance_trades(h).collect()}
    assert trades[("P", "VTI")] == ("SELL", pytest.approx(1000.0))
    assert trades[("P", "BND")] == ("BUY", pytest.approx(1000.0))
    assert trades[("Q", "VOO")] == ("SELL", pytest.approx(2400.0))  # one fund at 52% of itself
    harvest = {r.asset_symbol: r.replacement_symbol
               for r in advisory.tax_loss_harvest(h, "2025-01-01").collect()}
    assert harvest == {"VTI": "SCHB"}  # VOO is held only 12 days
    goals = spark.createDataFrame([("G", 100000.0, 10000.0, 10), ("H", 100.0, 1000.0, 5)],
                                  "goal_id string, target_amount double, "
                                  "current_savings double, years_to_goal int")
    sav = {r.goal_id: r.monthly_saving for r in advisory.required_savings(goals).collect()}
    gap = 100000 - 10000 * 1.07 ** 10
    assert sav["G"] == pytest.approx(gap * (0.07 / 12) / ((1 + 0.07 / 12) ** 120 - 1))
    assert sav["H"] == 0.0


def test_protected_attribute_check_is_a_substring_test(spark):
    cols = spark.createDataFrame([("engagement_rate",), ("income",), ("marital_status",)],
                                 "column_name string")
    got = {r.column_name: r.is_protected
           for r in altcredit.protected_attribute_check(cols).collect()}
    assert got == {"engagement_rate": True, "income": False, "marital_status": True}


def test_partner_reports(spark):
    p = spark.createDataFrame([("P1", "One", "ACTIVE"), ("P2", "Two", "SUSPENDED")],
                              "partner_id string, partner_name string, status string")
    acc = spark.createDataFrame([("P1", "A1", 100.0), ("P1", "A2", 50.0)],
                                "partner_id string, account_id string, balance double")
    cards = spark.createDataFrame([("P1", "K1"), ("P1", "K2"), ("P1", "K3")],
                                  "partner_id string, card_id string")
    tx = spark.createDataFrame([("P1", "T1", T0, 10.0, "POSTED"), ("P1", "T2", T0, 20.0, "POSTED")],
                               "partner_id string, transaction_id string, "
                               "transaction_date timestamp, amount double, status string")
    d = partners.partner_dashboard(p, acc, cards, tx, "2025-01-01").collect()
    assert len(d) == 1 and (d[0].accounts, d[0].cards, d[0].transactions) == (2, 3, 2)
    assert d[0].total_deposits == 150.0 and d[0].volume_30d == 30.0  # no fan-out
    share = partners.partner_revenue_share(tx, p).first()
    assert float(share.total_fees) == pytest.approx(0.029 * 30 + 0.60)
    assert float(share.partner_share) == pytest.approx(float(share.total_fees) * 0.2)
    log = spark.createDataFrame([(1, "P1", T0, 100, True), (2, "P1", T0, 300, False),
                                 (2, "P1", T0, 300, False)],
                                "log_id long, partner_id string, request_timestamp timestamp, "
                                "response_time_ms int, success boolean")
    m = partners.api_performance_metrics(log).first()
    assert (m.total_requests, m.failed_requests) == (2, 1)
    assert m.p95_response_time_ms == pytest.approx(290.0)


def test_cost_summary_and_long_runs(spark):
    usage = spark.createDataFrame(
        [("c1", "i3.xlarge", "a", 10.0, 1, _dt.date(2024, 12, 30)),
         ("c2", None, "b", 1.0, 0, _dt.date(2024, 10, 1))],
        "cluster_id string, node_type string, user_email string, duration_hours double, "
        "num_workers int, usage_date date")
    costed = costs.cluster_usage_cost(usage, costs.node_rates(spark))
    s = costs.cost_summary(costed, "2025-01-01").first()
    assert s.unique_clusters == 1 and s.total_cost == pytest.approx(10 * 2 * (0.75 + 0.312))
    lr = costs.long_running_usage(costed, "2025-01-01").first()
    assert lr.long_running_count == 1 and lr.alert is False
