"""Bronze to silver cleaning for the five core tables.

Each ``*_derived`` function keeps the newest extract per id and adds the
derived columns; each ``*_clean`` function then applies the table's drop
rules.  The rule lists are exported so that the same predicates feed
:func:`ledgerlake.operators.expectations.expectation_metrics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import (
    date_lit, days_between, first_match, flag, round_ratio, ts_lit,
)
from ledgerlake.operators.dedupe import latest_per_key
from ledgerlake.operators.expectations import Expectation, apply_expectations
from ledgerlake.operators.windows import trailing_counts

# ---------------------------------------------------------------- customers

CUSTOMER_RULES = [
    Expectation("valid_email", "drop", "email IS NOT NULL AND email LIKE '%@%'"),
    Expectation("valid_age", "drop", "age BETWEEN 18 AND 100"),
    Expectation("valid_credit_score", "warn", "credit_score BETWEEN 300 AND 850"),
]


def customers_derived(customers: DataFrame, as_of=None) -> DataFrame:
    c = latest_per_key(customers, "customer_id")
    tenure = days_between(ts_lit(as_of), F.col("account_open_date"))
    score, income, age = F.col("credit_score"), F.col("annual_income"), F.col("age")
    return c.withColumns({
        "full_name": F.concat_ws(" ", "first_name", "last_name"),
        "email": F.lower(F.trim("email")),
        "phone": F.regexp_replace("phone", r"[^0-9+]", ""),
    }).withColumns({
        "ssn_last_4_masked": F.concat(F.lit("XXX-XX-"), F.col("ssn_last_4")),
        "customer_tenure_days": tenure.cast("int"),
        "customer_tenure_years": F.round(tenure / F.lit(365.0), 2),
        "is_high_value": flag((score >= 750) & (income >= 100000)),
        "risk_category": first_match((F.col("risk_rating") == "Low", 1),
                                     (F.col("risk_rating") == "Medium", 2),
                                     (F.col("risk_rating") == "High", 3), otherwise=4),
        "age_group": first_match((age < 25, "18-24"), (age < 35, "25-34"),
                                 (age < 45, "35-44"), (age < 55, "45-54"),
                                 (age < 65, "55-64"), otherwise="65+"),
        "income_bracket": first_match((income < 30000, "Low"), (income < 75000, "Medium"),
                                      (income < 150000, "High"), otherwise="Very High"),
        "silver_updated_at": ts_lit(as_of),
    })


def customers_clean(customers: DataFrame, as_of=None) -> DataFrame:
    """Silver customers: one row per customer_id that passes the drop rules."""
    return apply_expectations(customers_derived(customers, as_of), CUSTOMER_RULES)


def customers_kyc_validated(clean: DataFrame) -> DataFrame:
    return clean.where(flag(F.col("kyc_verified") & (F.col("account_status") == "Active")))


def customers_premium(clean: DataFrame) -> DataFrame:
    return clean.where(flag(F.col("customer_segment").isin("Premium", "Gold")
                            & (F.col("credit_score") >= 700)))


# ----------------------------------------------------------------- accounts

ACCOUNT_RULES = [
    Expectation("valid_customer_id", "drop", "customer_id IS NOT NULL"),
    Expectation("non_negative_balance", "warn",
                "balance >= 0 OR account_status = 'Closed'"),
    Expectation("valid_interest_rate", "warn", "interest_rate BETWEEN 0 AND 20"),
]


def accounts_derived(accounts: DataFrame, as_of=None) -> DataFrame:
    a = latest_per_key(accounts, "account_id")
    age = days_between(ts_lit(as_of), F.col("account_open_date"))
    idle = days_between(ts_lit(as_of), F.col("last_transaction_date"))
    bal, minimum = F.col("balance"), F.col("minimum_balance")
    n30 = F.col("transaction_count_30d")
    return a.withColumns({
        "account_age_days": age.cast("int"),
        "account_age_years": F.round(age / F.lit(365.0), 2),
        "days_since_last_transaction": idle.cast("int"),
        "is_dormant": flag(idle > 180),
        "balance_category": first_match((bal < 1000, "Low"), (bal < 10000, "Medium"),
                                        (bal < 50000, "High"), otherwise="Very High"),
        "has_overdraft_risk": flag((F.col("overdraft_protection") == F.lit(False))
                                   & (F.col("available_balance") < minimum)),
        "account_health_score": first_match((bal >= 2 * minimum, 100), (bal >= minimum, 75),
                                            (bal >= 0.5 * minimum, 50), otherwise=25),
        "monthly_activity_level": first_match((n30 > 50, "High"), (n30 > 20, "Medium"),
                                              (n30 > 5, "Low"), otherwise="Inactive"),
        "silver_updated_at": ts_lit(as_of),
    })


def accounts_clean(accounts: DataFrame, as_of=None) -> DataFrame:
    """Silver accounts: one row per account_id with age, dormancy and health."""
    return apply_expectations(accounts_derived(accounts, as_of), ACCOUNT_RULES)


def accounts_active(clean: DataFrame) -> DataFrame:
    return clean.where(flag((F.col("account_status") == "Active") & ~F.col("is_dormant")))


def accounts_at_risk(clean: DataFrame) -> DataFrame:
    """Accounts with overdraft risk, dormancy or a balance below the minimum."""
    below = flag(F.col("balance") < F.col("minimum_balance"))
    kept = clean.where(F.col("has_overdraft_risk") | F.col("is_dormant") | below)
    return kept.withColumn("risk_reasons", first_match(
        (F.col("has_overdraft_risk"), "Overdraft Risk"),
        (F.col("is_dormant"), "Dormant Account"),
        (below, "Below Minimum Balance")))


# ------------------------------------------------------------- transactions

TRANSACTION_RULES = [
    Expectation("valid_transaction_date", "drop", "transaction_date IS NOT NULL"),
    Expectation("positive_amount", "drop", "amount IS NOT NULL AND amount > 0"),
    Expectation("valid_fraud_score", "warn", "fraud_score BETWEEN 0 AND 1"),
]

VELOCITY_SECONDS = 86400
HIGH_VELOCITY_COUNT = 20


VELOCITY_COLUMNS = ["transactions_24h", "amount_24h", "has_high_velocity"]


def transactions_derived(txns: DataFrame, as_of=None, velocity: bool = True,
                         unique: bool = False, day_shares: int = 0) -> DataFrame:
    """Deduplicated transactions with derived columns.

    ``velocity=False`` leaves out the three 24-hour velocity columns for
    consumers that do not read them; the rows are the same, since no drop
    rule depends on velocity, and the velocity window is then not computed.
    ``unique`` says that ids occur once already, which saves a shuffle of all columns.
    ``day_shares`` asks for the rows of a day in at most so many tasks.
    """
    t = txns if unique else latest_per_key(txns, "transaction_id")
    if velocity:
        t = trailing_counts(t, "customer_id", "transaction_date", VELOCITY_SECONDS,
                            value_col="amount", count_name="transactions_24h",
                            sum_name="amount_24h", day_shares=day_shares)
    else:
        t = t.withColumns({"transactions_24h": F.lit(None).cast("bigint"),
                           "amount_24h": F.lit(None).cast("double")})
    ts, amount = F.col("transaction_date"), F.col("amount")
    t = t.withColumns({
        "transaction_hour": F.hour(ts),
        "transaction_day_of_week": F.dayofweek(ts),
        "transaction_month": F.month(ts),
    })
    hour, dow = F.col("transaction_hour"), F.col("transaction_day_of_week")
    night = flag(hour.between(0, 5))
    t = t.withColumns({
        "is_weekend": flag(dow.isin(1, 7)),
        "is_night_transaction": night,
        "amount_category": first_match((amount < 50, "Small"), (amount < 500, "Medium"),
                                       (amount < 2000, "Large"), otherwise="Very Large"),
        "transaction_risk_flag": first_match(
            (F.col("is_international") & (amount > 1000), "High"),
            (night & (amount > 500), "Medium"),
            (F.col("fraud_score") > 0.5, "Medium"), otherwise="Low"),
        "has_high_velocity": flag(F.col("transactions_24h") > HIGH_VELOCITY_COUNT),
        "merchant_name_clean": F.upper(F.trim(
            F.regexp_replace("merchant_name", r"[^A-Za-z0-9 ]", ""))),
        "silver_updated_at": ts_lit(as_of),
    })
    cols = [*txns.columns, "transaction_hour", "transaction_day_of_week", "transaction_month",
            "is_weekend", "is_night_transaction", "amount_category", "transaction_risk_flag",
            "transactions_24h", "amount_24h", "has_high_velocity", "merchant_name_clean",
            "silver_updated_at"]
    return t.select(*[c for c in cols if velocity or c not in VELOCITY_COLUMNS])


def transactions_clean(txns: DataFrame, as_of=None, velocity: bool = True,
                       unique: bool = False, day_shares: int = 0) -> DataFrame:
    """Silver transactions with calendar fields, risk flags and 24-hour velocity."""
    return apply_expectations(transactions_derived(txns, as_of, velocity, unique, day_shares),
                              TRANSACTION_RULES)


def transactions_completed(clean: DataFrame) -> DataFrame:
    return clean.where(flag((F.col("status") == "Completed") & ~F.col("is_fraud")))


def transactions_fraud_flagged(clean: DataFrame) -> DataFrame:
    """Confirmed fraud, high score, high velocity or large international rows."""
    fraud = flag(F.col("is_fraud"))
    high = flag(F.col("fraud_score") > 0.7)
    fast = flag(F.col("has_high_velocity"))
    intl = flag(F.col("is_international") & (F.col("amount") > 2000))
    return clean.where(fraud | high | fast | intl).withColumn("fraud_reason", first_match(
        (fraud, "Confirmed Fraud"), (high, "High Fraud Score"),
        (fast, "High Transaction Velocity"), (intl, "Large International Transaction")))


# -------------------------------------------------------------------- loans

LOAN_RULES = [
    Expectation("valid_customer_id", "drop", "customer_id IS NOT NULL"),
    Expectation("valid_interest_rate", "warn", "interest_rate BETWEEN 0 AND 30"),
    Expectation("valid_amounts", "warn", "loan_amount > 0 AND remaining_balance >= 0"),
]


def loans_derived(loans: DataFrame, as_of=None) -> DataFrame:
    ln = latest_per_key(loans, "loan_id")
    now = ts_lit(as_of)
    dpd, missed = F.col("days_past_due"), F.col("missed_payments")
    ltv = F.col("loan_to_value_ratio")
    bal, pay = F.col("remaining_balance"), F.col("monthly_payment")
    months_left = F.expr("try_cast(floor(remaining_balance / monthly_payment) AS INT)")
    return ln.withColumns({
        "loan_age_months": F.coalesce(F.months_between(now, F.col("origination_date")),
                                      F.lit(0.0)),
        "months_remaining": F.coalesce(F.months_between(F.col("maturity_date"), now),
                                       F.lit(0.0)),
        "percent_paid": F.when(F.col("loan_amount") > 0, round_ratio(
            "total_paid", "loan_amount", 2, times=100)).otherwise(0.0),
        "payment_performance": first_match((missed == 0, "Excellent"), (missed <= 1, "Good"),
                                           (missed <= 3, "Fair"), otherwise="Poor"),
        "delinquency_status": first_match((dpd == 0, "Current"), (dpd <= 30, "30 Days"),
                                          (dpd <= 60, "60 Days"), (dpd <= 90, "90 Days"),
                                          (dpd > 90, "90+ Days"), otherwise="Current"),
        "default_risk_category": first_match(
            (F.col("is_default") | (dpd > 120), "High"),
            (F.col("is_delinquent") | (missed >= 2) | (F.col("risk_score") < 600), "Medium"),
            otherwise="Low"),
        "loan_status_clean": first_match(
            (F.col("loan_status") == "In Default", "Default"),
            (dpd > 90, "Serious Delinquency"),
            (F.col("is_delinquent"), "Delinquent"), otherwise=F.col("loan_status")),
        "estimated_payoff_date": F.when((bal > 0) & (pay > 0),
                                        F.add_months(date_lit(as_of), months_left)),
        "is_at_risk": flag((missed >= 2) | (dpd > 30)
                           | (F.col("debt_to_income_ratio") > 0.43)),
        "ltv_category": first_match((ltv > 0.9, "High"), (ltv > 0.8, "Medium"),
                                    otherwise="Low"),
        "silver_updated_at": now,
    })


def loans_clean(loans: DataFrame, as_of=None) -> DataFrame:
    """Silver loans with ageing, delinquency and default-risk bands."""
    return apply_expectations(loans_derived(loans, as_of), LOAN_RULES)


def loans_active(clean: DataFrame) -> DataFrame:
    return clean.where(flag((F.col("loan_status_clean") == "Active")
                            & (F.col("remaining_balance") > 0)))


def loans_delinquent(clean: DataFrame) -> DataFrame:
    """Delinquent, defaulted or past-due loans, graded by severity."""
    dpd = F.col("days_past_due")
    kept = clean.where(flag(F.col("is_delinquent")) | flag(F.col("is_default"))
                       | flag(dpd > 0))
    return kept.withColumn("severity", first_match(
        (dpd > 90, "Critical"), (dpd > 60, "Severe"), (dpd > 30, "Moderate"),
        otherwise="Minor"))


# ------------------------------------------------------------- credit cards

CARD_RULES = [
    Expectation("valid_customer_id", "drop", "customer_id IS NOT NULL"),
    Expectation("valid_utilization", "warn", "utilization_percent BETWEEN 0 AND 100"),
    Expectation("positive_credit_limit", "warn", "credit_limit > 0"),
]


def credit_cards_derived(cards: DataFrame, as_of=None) -> DataFrame:
    c = latest_per_key(cards, "card_id")
    now = ts_lit(as_of)
    u, dpd = F.col("utilization_percent"), F.col("days_past_due")
    late, missed = F.col("late_payments"), F.col("missed_payments")
    limit = F.col("credit_limit")
    c = c.withColumns({
        "card_age_months": F.months_between(now, F.col("issue_date")),
        "months_until_expiry": F.months_between(F.col("expiry_date"), now),
    })
    a = F.least(F.col("card_age_months"), F.lit(12.0))
    return c.withColumns({
        "is_expiring_soon": flag(F.col("months_until_expiry") <= 3),
        "is_expired": flag(F.col("expiry_date") < now),
        "utilization_category": first_match((u < 30, "Low"), (u < 50, "Medium"),
                                            (u < 75, "High"), otherwise="Very High"),
        "payment_status": first_match((dpd == 0, "Current"), (dpd <= 30, "Late"),
                                      (dpd <= 60, "Delinquent"),
                                      otherwise="Seriously Delinquent"),
        "payment_behavior": first_match((late + missed == 0, "Excellent"), (late <= 1, "Good"),
                                        (late <= 3, "Fair"), otherwise="Poor"),
        "card_health_score": first_match(((u < 30) & (late == 0) & (dpd == 0), 100),
                                         ((u < 50) & (late <= 1), 75),
                                         (u < 75, 50), otherwise=25),
        "credit_limit_category": first_match((limit < 5000, "Basic"),
                                             (limit < 15000, "Standard"),
                                             (limit < 30000, "Premium"), otherwise="Elite"),
        "monthly_spend_estimate": F.when(a > 0, round_ratio("current_balance", a, 2))
                                   .otherwise(0.0),
        "rewards_earn_rate_monthly": F.when(a > 0, round_ratio("rewards_earned_ytd", a, 0))
                                      .otherwise(0.0),
        "is_at_risk": flag((u > 80) | F.col("is_delinquent") | (missed >= 2)),
        "min_payment_to_balance_ratio": F.when(
            F.col("statement_balance") > 0,
            round_ratio("minimum_payment", "statement_balance", 2, times=100)
        ).otherwise(0.0),
        "paying_minimum_only": flag((F.col("last_payment_amount") > 0)
                                    & (F.col("last_payment_amount")
                                       <= F.lit(1.1) * F.col("minimum_payment"))),
        "silver_updated_at": now,
    })


def credit_cards_clean(cards: DataFrame, as_of=None) -> DataFrame:
    """Silver credit cards with expiry, utilisation, payment and health bands."""
    return apply_expectations(credit_cards_derived(cards, as_of), CARD_RULES)


def credit_cards_active(clean: DataFrame) -> DataFrame:
    return clean.where(flag((F.col("card_status") == "Active") & ~F.col("is_expired")))


def credit_cards_high_risk(clean: DataFrame) -> DataFrame:
    """Cards at risk, over 90% utilised, delinquent or paid at the minimum."""
    u90 = flag(F.col("utilization_percent") > 90)
    delinquent = flag(F.col("is_delinquent"))
    minimum = flag(F.col("paying_minimum_only"))
    kept = clean.where(flag(F.col("is_at_risk")) | u90 | delinquent | minimum)
    return kept.withColumn("risk_factors", F.concat_ws(
        ", ",
        F.when(u90, F.lit("High Utilization")),
        F.when(delinquent, F.lit("Delinquent")),
        F.when(minimum, F.lit("Minimum Payments Only")),
        F.when(flag(F.col("missed_payments") >= 2), F.lit("Multiple Missed Payments"))))


SILVER_JOBS = {
    "silver_customers": ("customers", customers_derived, CUSTOMER_RULES),
    "silver_accounts": ("accounts", accounts_derived, ACCOUNT_RULES),
    "silver_transactions": ("bank_transactions", transactions_derived, TRANSACTION_RULES),
    "silver_loans": ("loans", loans_derived, LOAN_RULES),
    "silver_credit_cards": ("credit_cards", credit_cards_derived, CARD_RULES),
}
