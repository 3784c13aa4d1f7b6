"""Instant payments, merchant settlement and custody (crypto) reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import MONEY, first_match, flag, labels_array, ts_lit
from ledgerlake.operators.dedupe import one_per_id
from ledgerlake.operators.windows import trailing_counts

IN_FLIGHT = ["INITIATED", "VALIDATED", "SUBMITTED", "PENDING"]


def unique_payments(payments: DataFrame) -> DataFrame:
    return one_per_id(payments, "transaction_id")


def instant_payment_metrics(payments: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    now = ts_lit(as_of)
    p = unique_payments(payments).where(
        (F.col("initiated_at") >= now - F.expr(f"INTERVAL {int(days)} DAYS"))
        & (F.col("initiated_at") < now))
    status = F.col("status")
    ms = F.col("total_processing_time_ms")
    return p.groupBy(F.to_date("initiated_at").alias("payment_day"), "payment_network").agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.count_if(status == "COMPLETED").alias("completed"),
        F.count_if(status == "REJECTED").alias("rejected"),
        F.count_if(status == "RETURNED").alias("returned"),
        F.count_if(F.col("fraud_check_passed") == F.lit(False)).alias("fraud_blocked"),
        F.sum(F.when(status == "COMPLETED", F.col("amount"))).cast("decimal(28,2)")
         .alias("completed_volume"),
        F.avg(ms).alias("avg_processing_ms"),
        F.percentile(ms, 0.95).alias("p95_processing_ms"),
        F.max(ms).alias("max_processing_ms"),
        F.avg("fraud_score").alias("avg_fraud_score"))


def payment_live_status(payments: DataFrame, as_of=None) -> DataFrame:
    now = ts_lit(as_of)
    p = unique_payments(payments).where(F.col("initiated_at") < now)
    in_flight = F.col("status").isin(*IN_FLIGHT)
    last_hour = F.col("initiated_at") >= now - F.expr("INTERVAL 1 HOUR")
    n_hour = F.count_if(last_hour)
    return p.agg(
        F.count_if(in_flight).alias("in_flight_count"),
        F.coalesce(F.sum(F.when(in_flight, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
         .alias("in_flight_amount"),
        n_hour.alias("last_hour_count"),
        F.coalesce(F.sum(F.when(last_hour, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
         .alias("last_hour_volume"),
        F.avg(F.when(last_hour, F.col("total_processing_time_ms"))).alias("last_hour_avg_ms"),
        F.when(n_hour > 0, F.lit(100.0) * F.count_if(last_hour & (F.col("status") == "COMPLETED"))
               / n_hour).alias("last_hour_success_pct"),
        F.count_if(last_hour & (F.col("fraud_check_passed") == F.lit(False)))
         .alias("last_hour_fraud_blocked"),
        F.max(F.when(F.col("completed_at") < now, F.col("completed_at")))
         .alias("latest_completion"))


def payment_fraud_rules(payments: DataFrame) -> DataFrame:
    """Evaluate the stored payment rules; BLOCK outranks REVIEW outranks ALERT.

    The first payment of each (originator, beneficiary) pair is found by an
    aggregate per pair and matched back on the unique transaction id, so a
    busy pair never has to fit in one task.
    """
    p = unique_payments(payments)
    p = trailing_counts(p, "originator_account_id", "initiated_at", 3600,
                        count_name="payments_last_hour", exact_time=True)
    firsts = (p.groupBy("originator_account_id", "beneficiary_account_number")
               .agg(F.min(F.struct("initiated_at", "transaction_id")).alias("f"))
               .select(F.col("f.transaction_id").alias("transaction_id"),
                       F.lit(True).alias("_first")))
    p = p.join(firsts, "transaction_id", "left")
    amount = F.col("amount")
    large = flag(amount > 10000)
    velocity = flag(F.col("payments_last_hour") > 5)
    new_pair = flag(F.col("_first") & (amount > 5000))
    night = flag(F.hour("initiated_at").between(0, 5) & (amount > 1000))
    return p.select(
        "transaction_id", "originator_account_id", "initiated_at", "amount",
        F.coalesce("payments_last_hour", F.lit(0)).cast("bigint").alias("payments_last_hour"),
        labels_array((large, "LARGE_AMOUNT"), (velocity, "VELOCITY"),
                     (new_pair, "NEW_BENEFICIARY"), (night, "NIGHT")).alias("triggered_rules"),
        first_match((velocity, "BLOCK"), (large | new_pair, "REVIEW"), (night, "ALERT"),
                    otherwise="ALLOW").alias("decision"))


# Payment status chain in its legal order; the last three end a payment.
STATUS_CHAIN = ["INITIATED", "VALIDATED", "SUBMITTED", "PENDING", "ACCEPTED", "COMPLETED"]
TERMINAL = ["REJECTED", "RETURNED", "CANCELLED"]


def payment_status_history(payments: DataFrame) -> DataFrame:
    """Status steps rebuilt from stage times; a per-row array job, no shuffle after dedupe."""
    p = unique_payments(payments)
    order = {s: i + 1 for i, s in enumerate(STATUS_CHAIN)}
    stages = [("INITIATED", "initiated_at"), ("VALIDATED", "validated_at"),
              ("SUBMITTED", "submitted_at"), ("ACCEPTED", "accepted_at"),
              ("COMPLETED", "completed_at")]

    def ev(status, ts, rank):
        return F.struct(ts.alias("at"), F.lit(rank).alias("ord"), F.lit(status).alias("status"))
    latest = F.greatest(*[F.col(c) for _, c in stages])
    events = [ev(s, F.col(c), order[s]) for s, c in stages]
    events.append(F.when(F.col("status").isin(*TERMINAL) & latest.isNotNull(),
                         F.struct(latest.alias("at"), F.lit(len(STATUS_CHAIN) + 1).alias("ord"),
                                  F.col("status").alias("status"))))
    arr = F.array_sort(F.filter(F.array(*events), lambda e: e.isNotNull() & e["at"].isNotNull()))
    steps = p.select("transaction_id", arr.alias("ev")).select(
        "transaction_id", "ev", F.posexplode("ev").alias("i", "cur"))
    prev = F.when(F.col("i") > 0, F.element_at(F.col("ev"), F.col("i")))
    out = steps.select(
        "transaction_id", (F.col("i") + 1).cast("int").alias("step"),
        F.col("cur.status").alias("new_status"), F.col("cur.at").alias("status_at"),
        F.col("cur.ord").alias("_ord"), prev.alias("_prev"))
    legal = F.col("new_status").isin(*TERMINAL) | (F.col("_prev.ord") < F.col("_ord"))
    return out.select(
        "transaction_id", "step", "new_status", "status_at",
        F.col("_prev.status").alias("previous_status"),
        F.floor((F.unix_micros("status_at") - F.unix_micros(F.col("_prev.at"))) / 1000)
         .cast("bigint").alias("step_ms"),
        (F.col("_prev").isNotNull() & ~flag(legal)).alias("is_illegal_step"))


def next_business_day(d: F.Column) -> F.Column:
    dow = F.dayofweek(d)  # Sunday 1 ... Saturday 7
    return F.when(dow == 6, F.date_add(d, 3)).when(dow == 7, F.date_add(d, 2)) \
            .otherwise(F.date_add(d, 1))


def merchant_settlement(txns: DataFrame, schedule: str = "T+2", rate: float = 0.029,
                        fixed: float = 0.30) -> DataFrame:
    sales = txns.where((F.col("status") == "Completed") & (F.col("transaction_type") == "Purchase")
                       & F.col("merchant_id").isNotNull())
    day = F.to_date("transaction_date")
    if schedule == "T+1":
        payout = next_business_day(day)
    elif schedule == "T+2":
        payout = next_business_day(next_business_day(day))
    elif schedule == "WEEKLY":
        payout = F.next_day(day, "Mon")
    else:
        raise ValueError(f"unknown schedule {schedule}")
    amount = F.col("amount").cast(MONEY)
    fee = F.round(amount * F.lit(str(rate)).cast(MONEY) + F.lit(str(fixed)).cast(MONEY), 2)
    rows = sales.select("merchant_id", payout.alias("payout_date"), amount.alias("amount"),
                        fee.cast(MONEY).alias("fee"))
    return rows.groupBy("merchant_id", "payout_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("double").alias("gross_amount"),
        F.sum("fee").cast("double").alias("total_fees"),
        F.sum(F.col("amount") - F.col("fee")).cast("double").alias("net_amount"))


# ------------------------------------------------------------------ crypto

def high_risk_crypto_transactions(txns: DataFrame) -> DataFrame:
    kept = txns.where(flag(F.col("is_high_risk")) | flag(F.col("aml_risk_score") > 70)
                      | flag(F.col("amount_usd") > 10000))
    return kept.select("transaction_id", "customer_id", "wallet_id", "transaction_type",
                       "currency", "amount", "amount_usd", "aml_risk_score", "is_high_risk",
                       "risk_reasons") \
               .orderBy(F.col("aml_risk_score").desc_nulls_last(),
                        F.col("amount_usd").desc_nulls_last(), "transaction_id")


def daily_crypto_volume(txns: DataFrame) -> DataFrame:
    ok = txns.where(F.col("status") == "CONFIRMED")
    out = ok.groupBy(F.to_date("initiated_at").alias("volume_day"), "currency",
                     "transaction_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(38,18)").alias("total_amount"),
        F.sum("amount_usd").cast("decimal(28,2)").alias("total_usd"),
        F.count("amount_usd").alias("_n_usd"))
    return out.select("volume_day", "currency", "transaction_type", "transaction_count",
                      "total_amount", "total_usd",
                      F.when(F.col("_n_usd") > 0, (F.col("total_usd") / F.col("_n_usd"))
                             .cast("decimal(22,6)")).alias("avg_usd"))
