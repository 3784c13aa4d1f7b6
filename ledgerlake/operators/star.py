"""Star schema: dimensions and facts keyed by yyyyMMdd integers.

Only dimensions with a proven size bound are broadcast: the date
dimension holds one row per calendar day of its range.  The other
dimensions grow with the data, so their joins are left to the planner;
adaptive execution switches them to broadcast when the measured size
permits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.rules import date_key, first_match, flag, money_sum, ts_lit

HIGH_RISK_CATEGORIES = ["Gambling", "Adult Entertainment", "Crypto"]
LOW_RISK_CATEGORIES = ["Gas Station", "Grocery", "Pharmacy"]


def dim_date(spark: SparkSession, start="2020-01-01", end="2030-12-31",
             events: DataFrame | None = None, ts_col: str = "transaction_date") -> DataFrame:
    """One row per day of [start, end], widened to cover every event day."""
    lo = F.lit(_dt.date.fromisoformat(str(start)))
    hi = F.lit(_dt.date.fromisoformat(str(end)))
    if events is not None:
        bounds = events.agg(F.min(F.to_date(ts_col)).alias("a"), F.max(F.to_date(ts_col)).alias("b"))
        span = bounds.select(F.least(lo, F.coalesce("a", lo)).alias("lo"),
                             F.greatest(hi, F.coalesce("b", hi)).alias("hi"))
    else:
        span = spark.range(1).select(lo.alias("lo"), hi.alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    d = F.col("d")
    month = F.month(d)
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        date_key(d).alias("date_key"), d.alias("date_value"), F.year(d).alias("year"),
        F.quarter(d).alias("quarter"), month.alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day_of_month"), dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), (dow >= 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.when(month >= 7, F.year(d)).otherwise(F.year(d) - 1).alias("fiscal_year"),
        (F.floor(F.pmod(month - 7, F.lit(12)) / 3) + 1).cast("int").alias("fiscal_quarter"))


def dim_merchant(txns: DataFrame, as_of=None) -> DataFrame:
    """One row per merchant id with the name and category of its latest transaction."""
    latest = (txns.where(F.col("merchant_id").isNotNull())
                  .groupBy("merchant_id")
                  .agg(F.max_by(F.struct("merchant_name", "merchant_category"),
                                F.struct("transaction_date", "transaction_id")).alias("m"))
                  .select("merchant_id", "m.merchant_name", "m.merchant_category"))
    cat = F.col("merchant_category")
    high = flag(cat.isin(*HIGH_RISK_CATEGORIES))
    return latest.select(
        "merchant_id", "merchant_name", "merchant_category",
        first_match((high, "High Risk"), (cat.isin(*LOW_RISK_CATEGORIES), "Low Risk"),
                    otherwise="Medium Risk").alias("merchant_type"),
        F.when(high, "High").otherwise("Low").alias("risk_level"),
        high.alias("is_high_risk"), ts_lit(as_of).alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"), F.lit(True).alias("is_current"))


# The five fixed banking products: id, name, type, category, rate min/max,
# minimum balance and monthly fee.
PRODUCTS = [
    ("PROD-001", "Basic Checking", "Checking", "Deposit Account", 0.0, 0.1, 0.0, 5.0),
    ("PROD-002", "Premium Checking", "Checking", "Deposit Account", 0.1, 0.5, 1000.0, 0.0),
    ("PROD-003", "Savings Account", "Savings", "Deposit Account", 0.5, 2.0, 100.0, 0.0),
    ("PROD-004", "Personal Loan", "Personal Loan", "Lending", 5.0, 18.0, 0.0, 0.0),
    ("PROD-005", "Credit Card - Standard", "Credit Card", "Credit", 15.0, 25.0, 0.0, 0.0),
]
PRODUCT_SCHEMA = ("product_id string, product_name string, product_type string, "
                  "product_category string, interest_rate_min double, interest_rate_max double, "
                  "minimum_balance double, monthly_fee double")


def holdings(accounts: DataFrame, loans: DataFrame, cards: DataFrame) -> DataFrame:
    """The product type of every account, loan and card held."""
    return (accounts.select(F.col("account_type").alias("product_type"))
            .unionByName(loans.select(F.col("loan_type").alias("product_type")))
            .unionByName(cards.select(F.lit("Credit Card").alias("product_type"))))


def dim_product(spark: SparkSession, as_of=None, held: DataFrame | None = None
                ) -> DataFrame:
    """The five fixed products; with ``held`` (product_type per held
    account, loan or card) each product also carries how many are held of
    its type, which shows which catalogue entries are in use."""
    products = spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)
    if held is not None:
        counts = held.groupBy("product_type").agg(F.count(F.lit(1)).alias("holdings_of_type"))
        products = products.join(counts, "product_type", "left").select(
            *[F.col(c) for c in products.columns],
            F.coalesce("holdings_of_type", F.lit(0)).alias("holdings_of_type"))
    return products.select(
        "*", ts_lit(as_of).alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"), F.lit(True).alias("is_current"))


def dim_branch(accounts: DataFrame, as_of=None) -> DataFrame:
    ids = accounts.where(F.col("branch_id").isNotNull()).select("branch_id").distinct()
    none = F.lit(None).cast("string")
    return ids.select("branch_id", F.concat(F.lit("Branch "), "branch_id").alias("branch_name"),
                      none.alias("branch_type"), none.alias("city"), none.alias("state"),
                      none.alias("region"), ts_lit(as_of).alias("effective_from"),
                      F.lit(None).cast("timestamp").alias("effective_to"),
                      F.lit(True).alias("is_current"))


def fact_transactions(txns: DataFrame, dim_customer: DataFrame, dim_account: DataFrame | None,
                      merchants: DataFrame) -> DataFrame:
    """One fact row per silver transaction; lookups are one-row-per-key left joins.

    Without ``dim_account`` the account key is left NULL and its lookup is
    skipped (for reports that do not read it).
    """
    cust = dim_customer.where("is_current").select("customer_id", "customer_sk")
    merch = merchants.select(F.col("merchant_id").alias("_m_id"))
    t = txns.join(cust, "customer_id", "left")
    if dim_account is not None:
        acct = dim_account.where("is_current").select("account_id", "account_sk")
        t = t.join(acct, "account_id", "left")
    else:
        t = t.withColumn("account_sk", F.lit(None).cast("bigint"))
    t = t.join(merch, t.merchant_id == merch._m_id, "left")
    return t.select(
        "transaction_id", date_key(F.col("transaction_date")).alias("date_key"), "customer_sk",
        "account_sk", F.col("_m_id").alias("merchant_id"), "transaction_type", "channel",
        "status", "amount", F.lit(0.0).alias("fee_amount"),
        first_match((F.col("transaction_risk_flag") == "High", 3),
                    (F.col("transaction_risk_flag") == "Medium", 2), otherwise=1)
        .alias("risk_score"),
        "is_fraud", "is_international", "is_night_transaction", "is_weekend")


def fact_account_daily_snapshot(txns: DataFrame) -> DataFrame:
    debit = F.col("is_debit")
    amount = F.col("amount")
    snap = txns.groupBy("account_id", "customer_id",
                        date_key(F.col("transaction_date")).alias("date_key")).agg(
        F.count_if(debit == F.lit(False)).alias("deposit_count"),
        F.count_if(debit == F.lit(True)).alias("withdrawal_count"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.coalesce(money_sum(F.when(debit == F.lit(False), amount)), F.lit(0.0))
         .alias("total_deposits"),
        F.coalesce(money_sum(F.when(debit == F.lit(True), amount)), F.lit(0.0))
         .alias("total_withdrawals"),
        F.min("balance_after").alias("min_balance"),
        F.max("balance_after").alias("max_balance"),
        F.avg("balance_after").alias("avg_balance"),
        F.max_by("balance_after", F.struct("transaction_date", "transaction_id"))
         .alias("ending_balance"),
    )
    return snap.withColumns({
        "beginning_balance": F.col("ending_balance") - F.col("total_deposits")
                             + F.col("total_withdrawals"),
        "is_overdrawn": F.col("min_balance") < 0,
        "fees_charged": F.lit(0.0),
        "interest_earned": F.lit(0.0),
    })


def fact_loan_performance(loans: DataFrame, dim_customer: DataFrame) -> DataFrame:
    cust = dim_customer.where("is_current").select("customer_id", "customer_sk")
    ln = loans.join(cust, "customer_id", "left")
    principal = F.col("loan_amount") - F.col("remaining_balance")
    return ln.select(
        "loan_id", "customer_sk",
        F.when(F.col("origination_date").isNotNull(), date_key(F.col("origination_date")))
         .alias("origination_date_key"),
        "loan_type", "loan_status", "loan_amount", "interest_rate", "term_months",
        "monthly_payment", "remaining_balance", "total_paid", principal.alias("principal_paid"),
        (F.col("total_paid") - principal).alias("interest_paid"), F.lit(0.0).alias("fees_paid"),
        F.lit(0.0).alias("default_probability"), "days_past_due", "missed_payments",
        "is_delinquent", "is_default")


def fact_credit_card_usage(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Card spend matched on (customer, last four digits); lowest card id wins."""
    best = (cards.where(F.col("card_last_4").isNotNull())
                 .groupBy("customer_id", "card_last_4")
                 .agg(F.min_by(F.struct("card_id", "card_type", "credit_limit",
                                        "available_credit"), F.col("card_id")).alias("c")))
    t = txns.where(F.col("card_last_4").isNotNull())
    j = t.join(best, ["customer_id", "card_last_4"], "left")
    matched = F.col("c").isNotNull()
    return j.select(
        "transaction_id", date_key(F.col("transaction_date")).alias("date_key"), "customer_id",
        F.when(matched, F.col("c.card_id")).otherwise("UNKNOWN").alias("card_id"),
        F.when(matched, F.col("c.card_type")).otherwise("Unknown").alias("card_type"),
        F.when(matched, F.col("c.credit_limit")).otherwise(0.0).alias("credit_limit"),
        F.when(matched, F.col("c.available_credit")).otherwise(0.0).alias("available_credit"),
        "amount", "merchant_category", flag(F.col("status") == "Failed").alias("is_declined"),
        F.lit(0.0).alias("fee_amount"), F.lit(0.0).alias("rewards_earned"))


def star_spend_report(fact: DataFrame, dates: DataFrame, dim_customer: DataFrame,
                      merchants: DataFrame, year: int = 2024) -> DataFrame:
    days = F.broadcast(dates.where(F.col("year") == year)
                            .select("date_key", "date_value", "month_name"))
    cust = dim_customer.where("is_current").select("customer_sk", "customer_segment")
    merch = merchants.select("merchant_id", "merchant_category")
    j = fact.join(days, "date_key").join(cust, "customer_sk").join(merch, "merchant_id")
    return j.groupBy("date_value", "month_name", "customer_segment", "merchant_category").agg(
        money_sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"))
