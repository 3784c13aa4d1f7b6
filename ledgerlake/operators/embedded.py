"""Embedded finance for merchants: pay-later schedules, payment splits and
revenue-based repayment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bnpl_schedule(purchases: DataFrame, instalments: int = 4, every_days: int = 14,
                  amount_col: str = "amount", date_col: str = "transaction_date") -> DataFrame:
    """Interest-free instalments, one row each; the last absorbs the rounding.

    The first instalment is due on the purchase day, the rest every
    ``every_days`` days.  Instalments of a purchase always sum to its amount.
    """
    dec = "decimal(18,2)"
    total = F.col(amount_col).cast(dec)
    part = F.floor(total * 100 / instalments) / 100
    rows = purchases.select("transaction_id", "customer_id", total.alias("purchase_amount"),
                            F.to_date(date_col).alias("purchase_date"),
                            part.cast(dec).alias("_part"),
                            F.explode(F.sequence(F.lit(1), F.lit(instalments)))
                            .alias("instalment_number"))
    last = F.col("instalment_number") == instalments
    amount = F.when(last, F.col("purchase_amount") - F.col("_part") * (instalments - 1)) \
              .otherwise(F.col("_part"))
    return rows.select("transaction_id", "customer_id", "purchase_amount", "instalment_number",
                       F.date_add("purchase_date",
                                  (F.col("instalment_number") - 1) * every_days).alias("due_date"),
                       amount.cast(dec).alias("instalment_amount"))


def split_payments(txns: DataFrame, platform_pct: float = 5.0,
                   third_party_fixed: float = 0.0) -> DataFrame:
    """Platform percentage and fixed third-party share; the seller takes the rest."""
    dec = "decimal(18,2)"
    total = F.col("amount").cast(dec)
    platform = F.round(total * F.lit(platform_pct) / F.lit(100), 2).cast(dec)
    third = F.least(F.lit(third_party_fixed).cast(dec), total - platform)
    shares = F.array(
        F.struct(F.lit("platform").alias("party"), platform.alias("share_amount")),
        F.struct(F.lit("third_party").alias("party"), third.cast(dec).alias("share_amount")),
        F.struct(F.lit("seller").alias("party"),
                 (total - platform - third).cast(dec).alias("share_amount")))
    return txns.select("transaction_id", "merchant_id", total.alias("amount"),
                       F.inline(shares))


def revenue_based_repayment(financing: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Daily repayment = share of sales; cumulative repayment capped at principal x factor.

    ``financing``: merchant_id, principal, factor_rate, repayment_pct, start_date.
    ``daily_sales``: merchant_id, sale_date, sales.  The running sum is per
    merchant over days (one row per merchant and day).
    """
    j = daily_sales.join(financing, "merchant_id").where(F.col("sale_date") >= F.col("start_date"))
    owed = F.col("principal") * F.col("factor_rate")
    due = F.col("sales") * F.col("repayment_pct") / F.lit(100.0)
    by_day = Window.partitionBy("merchant_id").orderBy("sale_date")
    w = by_day.rowsBetween(Window.unboundedPreceding, 0)
    out = j.withColumns({"total_owed": owed, "scheduled_repayment": due})
    out = out.withColumn("_cum", F.sum("scheduled_repayment").over(w))
    capped = F.least(F.col("_cum"), F.col("total_owed"))
    prev = F.coalesce(F.lag(capped).over(by_day), F.lit(0.0))
    return out.select("merchant_id", "sale_date", "sales", "total_owed", "scheduled_repayment",
                      (capped - prev).alias("repayment"), capped.alias("cumulative_repaid"),
                      (F.col("total_owed") - capped).alias("remaining_owed"))
