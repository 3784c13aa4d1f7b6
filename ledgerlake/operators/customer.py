"""Customer mart: per-customer rollups, the customer 360 table and scores.

Every rollup aggregates its source down to one row per customer *before*
any join (Spark does not push aggregation below a join), so the 360 join
is four one-to-one joins on ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import (
    MONEY, date_lit, first_match, flag, money_sum, on_or_after,
)

ACCOUNT_METRICS = ["total_accounts", "total_account_balance", "total_available_balance",
                   "active_accounts", "dormant_accounts", "account_types_list",
                   "longest_account_tenure", "total_transactions_30d", "avg_account_health"]


def customer_account_metrics(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_accounts"),
        money_sum("balance").alias("total_account_balance"),
        money_sum("available_balance").alias("total_available_balance"),
        F.count_if(F.col("account_status") == "Active").alias("active_accounts"),
        F.count_if(F.col("is_dormant")).alias("dormant_accounts"),
        F.sort_array(F.collect_list("account_type")).alias("account_types_list"),
        F.max("account_age_years").alias("longest_account_tenure"),
        F.sum("transaction_count_30d").cast("bigint").alias("total_transactions_30d"),
        F.avg("account_health_score").alias("avg_account_health"),
    )


def customer_transaction_metrics(txns: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Rollup of transactions since midnight ``days`` before the date of as_of."""
    since = F.date_sub(date_lit(as_of), days).cast("timestamp")
    amount = F.col("amount")
    recent = on_or_after(txns, "transaction_date", since)
    debits = F.coalesce(money_sum(F.when(F.col("is_debit") == F.lit(True), amount)), F.lit(0.0))
    credits = F.coalesce(money_sum(F.when(F.col("is_debit") == F.lit(False), amount)),
                         F.lit(0.0))
    return recent.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions_90d"),
        money_sum(amount).alias("transaction_volume_90d"),
        F.avg(amount).alias("avg_transaction_amount"),
        F.max(amount).alias("max_transaction_amount"),
        F.count_if(F.col("is_international")).alias("international_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_incidents"),
        F.avg("fraud_score").alias("avg_fraud_score"),
        F.count_distinct("merchant_category").alias("unique_merchant_categories"),
        debits.alias("total_debits_90d"),
        credits.alias("total_credits_90d"),
    ).withColumn("net_flow_90d", F.col("total_credits_90d") - F.col("total_debits_90d"))


def customer_loan_metrics(loans: DataFrame) -> DataFrame:
    return loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_loans"),
        money_sum("loan_amount").alias("total_loan_amount"),
        money_sum("remaining_balance").alias("total_loan_balance"),
        money_sum("monthly_payment").alias("total_monthly_loan_payment"),
        F.count_if(F.col("loan_status") == "Active").alias("active_loans"),
        F.count_if(F.col("is_delinquent")).alias("delinquent_loans"),
        F.count_if(F.col("is_default")).alias("defaulted_loans"),
        F.avg("risk_score").alias("avg_loan_risk_score"),
        F.max("days_past_due").alias("max_days_past_due"),
        F.sort_array(F.collect_list("loan_type")).alias("loan_types_list"),
    )


def customer_card_metrics(cards: DataFrame) -> DataFrame:
    return cards.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_credit_cards"),
        money_sum("credit_limit").alias("total_credit_limit"),
        money_sum("current_balance").alias("total_credit_card_balance"),
        F.avg("utilization_percent").alias("avg_credit_utilization"),
        money_sum("rewards_balance").alias("total_rewards_balance"),
        F.count_if(F.col("card_status") == "Active").alias("active_credit_cards"),
        F.count_if(F.col("is_delinquent")).alias("delinquent_credit_cards"),
        money_sum("minimum_payment").alias("total_minimum_payment"),
        F.sort_array(F.collect_list("card_type")).alias("card_types_list"),
        F.max("days_past_due").alias("max_card_days_past_due"),
    )


ZERO_FILLED = {
    "total_accounts": 0, "total_account_balance": 0.0, "active_accounts": 0,
    "transactions_90d": 0, "transaction_volume_90d": 0.0, "total_loans": 0,
    "total_loan_balance": 0.0, "active_loans": 0, "total_credit_cards": 0,
    "total_credit_limit": 0.0, "total_credit_card_balance": 0.0,
}

SCORE_COLUMNS = ["risk_composite_score", "customer_health_score", "churn_risk_score",
                 "customer_value_tier", "engagement_level", "relationship_strength"]


def customer_360_unscored(customers: DataFrame, account_metrics: DataFrame,
                          txn_metrics: DataFrame, loan_metrics: DataFrame,
                          card_metrics: DataFrame) -> DataFrame:
    """Customers left-joined to the four rollups, with wealth and product columns."""
    joined = (customers
              .join(account_metrics, "customer_id", "left")
              .join(txn_metrics, "customer_id", "left")
              .join(loan_metrics, "customer_id", "left")
              .join(card_metrics, "customer_id", "left"))
    joined = joined.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(joined.schema[c].dataType))
        for c, v in ZERO_FILLED.items()
    })
    def dec(c):
        return F.col(c).cast(MONEY)
    obligations = (F.coalesce(dec("total_monthly_loan_payment"), F.lit(0).cast(MONEY))
                   + F.coalesce(dec("total_minimum_payment"), F.lit(0).cast(MONEY)))
    income = F.col("annual_income")
    products = F.col("total_accounts") + F.col("total_loans") + F.col("total_credit_cards")
    return joined.withColumns({
        "total_assets": F.col("total_account_balance"),
        "total_liabilities": (dec("total_loan_balance") + dec("total_credit_card_balance"))
                             .cast("double"),
        "total_monthly_obligations": obligations.cast("double"),
        "product_count": products.cast("bigint"),
    }).withColumns({
        "net_worth": (dec("total_assets") - dec("total_liabilities")).cast("double"),
        "debt_to_income_ratio": F.when(
            income > 0, F.round(F.lit(12.0) * F.col("total_monthly_obligations") / income, 4)
        ).otherwise(0.0),
        "is_multi_product": F.col("product_count") >= 3,
        "estimated_lifetime_value": F.round(
            dec("transaction_volume_90d") * F.lit(365 * 3) / F.lit(90)
            + F.lit("0.02").cast(MONEY) * dec("total_credit_card_balance"), 2).cast("double"),
    })


def customer_scores(c360: DataFrame) -> DataFrame:
    """Add composite risk, health, churn risk, value tier, engagement, relationship."""
    score = F.col("credit_score")
    dti = F.col("debt_to_income_ratio")
    tenure = F.col("customer_tenure_years")
    n90 = F.col("transactions_90d")
    clv = F.col("estimated_lifetime_value")
    products = F.col("product_count")
    no_delinquency = (F.coalesce(F.col("delinquent_loans"), F.lit(0)) == 0) & \
                     (F.coalesce(F.col("delinquent_credit_cards"), F.lit(0)) == 0)
    any_delinquency = (F.col("delinquent_loans") > 0) | (F.col("delinquent_credit_cards") > 0)
    composite = F.round((F.coalesce(score.cast("double"), F.lit(500.0))
                         + F.coalesce(F.col("avg_loan_risk_score"), F.lit(500.0))
                         + F.lit(100.0)
                         - F.lit(100.0) * F.coalesce(F.col("avg_fraud_score"), F.lit(0.0)))
                        / F.lit(3.0), 0)
    scored = c360.withColumns({
        "risk_composite_score": composite,
        "customer_health_score": first_match(
            ((score >= 750) & no_delinquency & (dti < 0.36), 100),
            ((score >= 700) & (dti < 0.43), 75), (score >= 650, 50), otherwise=25),
        "churn_risk_score": first_match(
            ((n90 == 0) | (F.col("dormant_accounts") > 0), 80), (any_delinquency, 70),
            ((n90 < 5) & (tenure < 1), 60), (F.col("net_flow_90d") < 0, 40), otherwise=20),
        "customer_value_tier": first_match(
            ((clv > 50000) & F.col("is_multi_product") & (score >= 750), "Platinum"),
            ((clv > 25000) & (products >= 2), "Gold"), (clv > 10000, "Silver"),
            (clv > 5000, "Bronze"), otherwise="Basic"),
        "engagement_level": first_match((n90 >= 50, "High"), (n90 >= 20, "Medium"),
                                        (n90 >= 5, "Low"), otherwise="Inactive"),
    })
    return scored.withColumn("relationship_strength", first_match(
        (F.col("is_multi_product") & (tenure >= 5) & (F.col("customer_health_score") >= 75),
         "Strong"),
        ((products >= 2) & (tenure >= 2), "Moderate"), otherwise="Weak"))


def churn_category(score: F.Column) -> F.Column:
    return first_match((score >= 70, "High Risk"), (score >= 40, "Medium Risk"),
                       otherwise="Low Risk")


def customer_distribution(c360: DataFrame) -> DataFrame:
    """Counts per value tier, engagement, relationship and churn band in one pass."""
    dims = F.array(
        F.struct(F.lit("customer_value_tier").alias("dimension"),
                 F.col("customer_value_tier").alias("category")),
        F.struct(F.lit("engagement_level").alias("dimension"),
                 F.col("engagement_level").alias("category")),
        F.struct(F.lit("relationship_strength").alias("dimension"),
                 F.col("relationship_strength").alias("category")),
        F.struct(F.lit("churn_category").alias("dimension"),
                 churn_category(F.col("churn_risk_score")).alias("category")),
    )
    return (c360.select(F.inline(dims))
                .groupBy("dimension", "category")
                .agg(F.count(F.lit(1)).alias("customer_count")))


def customer_financial_summary(c360: DataFrame, ids: DataFrame) -> DataFrame:
    """Summary fields for the requested customer ids (a semi join, no fan-out)."""
    wanted = ids.select("customer_id").where(F.col("customer_id").isNotNull())
    return c360.join(wanted, "customer_id", "left_semi").select(
        "customer_id", "total_assets", "total_liabilities", "net_worth", "product_count",
        "customer_value_tier", "customer_health_score", "churn_risk_score",
        "engagement_level", "relationship_strength")


def customer_base_profile(customers: DataFrame) -> DataFrame:
    return customers.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.avg("credit_score").alias("avg_credit_score"),
        F.count_if(F.col("credit_score") < 600).alias("subprime_rows"),
    )


def segment_customers(customers: DataFrame, as_of=None) -> DataFrame:
    from ledgerlake.functions.rules import days_between, ts_lit
    score = F.col("credit_score")
    tenure = days_between(ts_lit(as_of), F.col("account_open_date")) / F.lit(365.0)
    out = customers.withColumn("tenure_years", tenure)
    t = F.col("tenure_years")
    return out.select(
        "customer_id", "credit_score", "tenure_years",
        first_match((score >= 750, "Low"), (score >= 650, "Medium"),
                    otherwise="High").alias("derived_risk_rating"),
        first_match(((score >= 750) & (t >= 5), "Premium"), ((score >= 700) & (t >= 3), "Gold"),
                    (score >= 650, "Silver"), (score >= 600, "Bronze"),
                    otherwise="Basic").alias("derived_segment"),
        "risk_rating", "customer_segment")


def standardize_contacts(customers: DataFrame) -> DataFrame:
    """Email pattern check and 3-3-4 phone formatting."""
    email_ok = F.trim(F.col("email")).rlike(
        r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$")
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    digits = F.when((F.length(digits) == 11) & digits.startswith("1"),
                    F.substring(digits, 2, 10)).otherwise(digits)
    out = customers.withColumn("phone_digits", digits)
    d = F.col("phone_digits")
    return out.select(
        "customer_id", "email", flag(email_ok).alias("email_valid"), "phone", "phone_digits",
        first_match((F.col("phone").isNull(), "000-000-0000"),
                    (F.length(d) == 10,
                     F.concat_ws("-", F.substring(d, 1, 3), F.substring(d, 4, 3),
                                 F.substring(d, 7, 4)))).alias("phone_formatted"))
