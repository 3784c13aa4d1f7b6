"""Partner (banking-as-a-service) reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import ts_lit
from ledgerlake.operators.dedupe import one_per_id
from ledgerlake.operators.ranks import exact_percentile


def partner_dashboard(partners: DataFrame, accounts: DataFrame, cards: DataFrame,
                      txns: DataFrame, as_of=None) -> DataFrame:
    """Per ACTIVE partner: each child table aggregated to one row per partner first,
    so the joins never multiply rows."""
    now = ts_lit(as_of)
    acc = accounts.groupBy("partner_id").agg(F.count_distinct("account_id").alias("accounts"),
                                             F.sum("balance").alias("total_deposits"))
    crd = cards.groupBy("partner_id").agg(F.count_distinct("card_id").alias("cards"))
    tx = txns.groupBy("partner_id").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum(F.when(F.col("transaction_date") >= now - F.expr("INTERVAL 30 DAYS"),
                     F.col("amount"))).alias("volume_30d"))
    p = partners.where(F.col("status") == "ACTIVE")
    out = p.join(acc, "partner_id", "left").join(crd, "partner_id", "left") \
           .join(tx, "partner_id", "left")
    return out.select("partner_id", "partner_name",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("accounts", "cards",
                                                                   "transactions")],
                      F.coalesce("total_deposits", F.lit(0.0)).alias("total_deposits"),
                      F.coalesce("volume_30d", F.lit(0.0)).alias("volume_30d"))


def api_performance_metrics(log: DataFrame) -> DataFrame:
    """Calls, outcomes and response times of each partner and UTC day.

    The 95th percentile is exact and found by rank, so a partner with most of
    the calls is spread over many tasks.
    """
    ms = F.col("response_time_ms")
    calls = one_per_id(log, "log_id").select(
        "partner_id", F.to_date("request_timestamp").alias("request_day"), "success",
        "response_time_ms")
    totals = calls.groupBy("partner_id", "request_day").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("success")).alias("successful_requests"),
        F.count_if(~F.col("success")).alias("failed_requests"),
        F.avg(ms).alias("avg_response_time_ms"), F.max(ms).alias("max_response_time_ms"))
    slow = exact_percentile(calls, ["partner_id", "request_day"], "response_time_ms", 0.95,
                            "p95_response_time_ms")
    return totals.join(slow, ["partner_id", "request_day"], "left")


def api_rate_limit_breaches(log: DataFrame, calls_per_minute: int = 100,
                            calls_per_day: int = 10_000) -> DataFrame:
    """Clock minutes and UTC days in which a partner made more calls than allowed."""
    minutes = one_per_id(log, "log_id").groupBy(
        "partner_id", F.date_trunc("minute", "request_timestamp").alias("period_start")).agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_if(F.col("status_code") == 429).alias("refused_requests"))
    days = minutes.groupBy("partner_id", F.date_trunc("day", "period_start").alias(
        "period_start")).agg(F.sum("request_count").alias("request_count"),
                             F.sum("refused_requests").alias("refused_requests"))

    def above(counts: DataFrame, period: str, limit: int) -> DataFrame:
        return counts.where(F.col("request_count") > limit).select(
            "partner_id", F.lit(period).alias("period"), "period_start", "request_count",
            (F.col("request_count") - limit).alias("excess_requests"), "refused_requests")

    return above(minutes, "MINUTE", calls_per_minute).unionAll(above(days, "DAY", calls_per_day))


def top_partners_by_volume(partners: DataFrame, txns: DataFrame, as_of=None,
                           k: int = 100) -> DataFrame:
    now = ts_lit(as_of)
    recent = txns.where((F.col("status") == "POSTED")
                        & (F.col("transaction_date") >= now - F.expr("INTERVAL 30 DAYS")))
    per = recent.groupBy("partner_id").agg(F.sum("amount").alias("total_volume"),
                                           F.count(F.lit(1)).alias("transaction_count"),
                                           F.avg("amount").alias("avg_transaction"))
    return per.join(partners.select("partner_id", "partner_name"), "partner_id") \
              .orderBy(F.col("total_volume").desc(), "partner_id").limit(k)


def partner_revenue_share(txns: DataFrame, partners: DataFrame, fee_rate: str = "0.029",
                          fee_fixed: str = "0.30", partner_share_pct: str = "20",
                          platform_fee: str = "500") -> DataFrame:
    """Per partner and month: fees of 2.9% + 0.30 per transaction, 20% to the partner.

    ``platform_fee`` is owed for each month with transactions and is not shared.
    """
    dec = "decimal(18,4)"
    fee = F.col("amount").cast(dec) * F.lit(fee_rate).cast(dec) + F.lit(fee_fixed).cast(dec)
    month = F.date_trunc("month", "transaction_date").cast("date")
    per = txns.groupBy("partner_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(fee).alias("total_fees"),
        F.sum(F.col("amount").cast(dec)).alias("volume"))
    share = F.col("total_fees") * F.lit(partner_share_pct).cast(dec) / F.lit(100)
    return per.join(partners.select("partner_id", "partner_name"), "partner_id", "left") \
              .withColumns({"partner_share": share,
                            "platform_share": F.col("total_fees") - share,
                            "platform_fee": F.lit(platform_fee).cast(dec)})
