"""Every query that has oracle SQL must match DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerlake.plans import (
    audit, gold, governance, monitoring, payments, privacy, products, silver, star,
)
from ledgerlake.plans.oracle import load_oracles
from tests.compare import assert_same_rows

QUERIES = {
    "customer_base_profile": gold.customer_base_profile,
    "silver_transactions": silver.silver_transactions,
    "fraud_analytics_daily": gold.fraud_analytics_daily,
    "merchant_fraud_analysis": gold.merchant_fraud_analysis,
    "transaction_type_daily": gold.transaction_type_daily,
    "customer_transaction_metrics": gold.customer_transaction_metrics,
    "loans_portfolio_summary": gold.loans_portfolio_summary,
    "credit_cards_portfolio_summary": gold.credit_cards_portfolio_summary,
    "transactions_summary_daily": gold.transactions_summary_daily,
    "daily_crypto_volume": payments.daily_crypto_volume,
    "audit_anomalies": audit.audit_anomalies,
    "pii_access_statistics": audit.pii_access_statistics,
    "check_referential_integrity": monitoring.check_referential_integrity,
    "high_risk_crypto_transactions": payments.high_risk_crypto_transactions,
    "read_customer_changes": star.read_customer_changes,
    "gdpr_compliance_stats": privacy.gdpr_compliance_stats,
    "instant_payment_metrics": payments.instant_payment_metrics,
    "recent_pii_access": audit.recent_pii_access,
    "failed_login_attempts": audit.failed_login_attempts,
    "gdpr_open_requests": privacy.gdpr_open_requests,
    "erasure_sla": privacy.erasure_sla,
    "erasure_worklist": privacy.erasure_worklist,
    "access_kpis": audit.access_kpis,
    "apply_retention": audit.apply_retention,
    "gdpr_audit_trail": audit.gdpr_audit_trail,
    "customer_account_metrics": gold.customer_account_metrics,
    "customer_loan_metrics": gold.customer_loan_metrics,
    "customer_card_metrics": gold.customer_card_metrics,
    "check_domain": monitoring.check_domain,
    "classify_intents": gold.classify_intents,
    "dim_date": star.dim_date,
    "score_fraud_rules": gold.score_fraud_rules,
    "recent_transactions": gold.recent_transactions,
    "fact_account_daily_snapshot": star.fact_account_daily_snapshot,
    "running_balance": gold.running_balance,
    "silver_customers": silver.silver_customers,
    "silver_accounts": silver.silver_accounts,
    "accounts_at_risk": silver.accounts_at_risk,
    "transactions_fraud_flagged": silver.transactions_fraud_flagged,
    "dim_merchant": star.dim_merchant,
    "post_sentiment": payments.post_sentiment,
    "expectation_metrics": silver.expectation_metrics,
    "customer_360": gold.customer_360,
    "standardize_contacts": gold.standardize_contacts,
    "segment_customers": gold.segment_customers,
    "account_accruals": gold.account_accruals,
    "card_terms": gold.card_terms,
    "loans_delinquent": silver.loans_delinquent,
    "lookup_customers": gold.lookup_customers,
    "excessive_pii_users": audit.excessive_pii_users,
    "pii_access_trends": audit.pii_access_trends,
    "recent_log_events": audit.recent_log_events,
    "payment_live_status": payments.payment_live_status,
    "scd2_version_stats": star.scd2_version_stats,
    "star_spend_report": star.star_spend_report,
    "credit_cards_high_risk": silver.credit_cards_high_risk,
    "fact_credit_card_usage": star.fact_credit_card_usage,
    "customer_fraud_profiles": gold.customer_fraud_profiles,
    "fraud_alerts": gold.fraud_alerts,
    "restrict_processing": privacy.restrict_processing,
    "dim_branch": star.dim_branch,
    "customer_holdings": gold.customer_holdings,
    "transactions_masked": governance.transactions_masked,
    "accounts_masked": governance.accounts_masked,
    "legal_holds": privacy.legal_holds,
    "subject_footprint": privacy.subject_footprint,
    "recent_fraud_alerts": gold.recent_fraud_alerts,
    "customer_scores": gold.customer_scores,
    "customer_distribution": gold.customer_distribution,
    "customer_financial_summary": gold.customer_financial_summary,
    "transactions_secure": governance.transactions_secure,
    "fraud_alerts_secure": governance.fraud_alerts_secure,
    "dim_product": star.dim_product,
    "payment_fraud_rules": payments.payment_fraud_rules,
    "financial_keywords": payments.financial_keywords,
    "layer_coverage": monitoring.layer_coverage,
    "business_kpis": monitoring.business_kpis,
    "silver_loans": silver.silver_loans,
    "silver_credit_cards": silver.silver_credit_cards,
    "cold_storage_summary": products.cold_storage_summary,
    "api_performance_metrics": products.api_performance_metrics,
    "api_rate_limit_breaches": products.api_rate_limit_breaches,
    "rebalance_trades": products.rebalance_trades,
    "tax_loss_harvest": products.tax_loss_harvest,
    "investment_goals": products.investment_goals,
    "sensitive_access_log": audit.sensitive_access_log,
    "data_modification_log": audit.data_modification_log,
}

TABLES = ["customers", "accounts", "bank_transactions", "loans", "credit_cards", "customer_cdc",
          "audit_log", "auth_log", "privacy_requests", "instant_payments", "crypto_transactions",
          "social_posts", "conversations", "crypto_wallets", "api_usage_log",
          "investment_portfolios"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('"
                    f"{os.path.join(sf001, t + '.parquet')}')")
    return con


ORACLES = load_oracles()


def test_every_oracle_has_a_query():
    assert set(ORACLES) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(name, spark, sf001, duck):
    expected = duck.sql(ORACLES[name]).df()
    actual = QUERIES[name](spark, sf001).toPandas()
    assert_same_rows(actual, expected)
