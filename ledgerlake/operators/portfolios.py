"""Managed portfolios: orders that restore targets, tax losses, savings goals.

Each portfolio row carries its holdings as an array, so everything is worked
out inside the row and nothing is shuffled after the newest extract of each
portfolio is found.  Money is compared exactly, before it is rounded.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import date_lit, flag
from ledgerlake.operators.advisory import HARVEST_REPLACEMENTS
from ledgerlake.operators.dedupe import latest_per_key

#: A holding's value: as wide as its product with a target percentage allows.
VALUE = "decimal(26,10)"
CENT = Decimal("0.01")
#: Yearly return that savings plans count on.
EXPECTED_RETURN = 0.07


def active_portfolios(portfolios: DataFrame) -> DataFrame:
    """The newest extract of each portfolio, where that is ACTIVE."""
    return latest_per_key(portfolios, "portfolio_id").where(F.col("status") == "ACTIVE")


def _value(holding: Column) -> Column:
    return (holding["quantity"] * holding["current_price"]).cast(VALUE)


def _total(holdings: Column) -> Column:
    """Sum of the holdings' values; those that lack quantity or price count as 0."""
    zero = F.lit(0).cast(VALUE)
    return F.aggregate(F.coalesce(holdings, F.array()), zero,
                       lambda total, h: (total + F.coalesce(_value(h), zero)).cast(VALUE))


def _cents(hundredths: Column) -> Column:
    """A number of cents, rounded half up, as money."""
    return (F.round(hundredths, 0).cast("decimal(25,0)") * F.lit(CENT)).cast("decimal(28,2)")


def rebalance_trades(portfolios: DataFrame, drift_percent: int = 5,
                     least_percent: int = 1) -> DataFrame:
    """Orders that restore the targets of portfolios that drifted from them.

    A portfolio is rebalanced when some holding's share is more than
    ``drift_percent`` points off its target; orders of ``least_percent`` of
    the portfolio or less are not worth placing.  Holdings lacking quantity or
    price are left out; those lacking a target count in the total alone.
    """
    rows = active_portfolios(portfolios).where(flag(F.col("auto_rebalance_enabled"))).withColumn(
        "total", _total(F.col("holdings"))).where("total > 0")

    def off(h: Column) -> Column:
        # A hundred times the order: positive when the holding is below its target.
        return F.col("total") * h["target_allocation_percent"] - _value(h) * 100

    drifted = F.exists("holdings", lambda h: F.coalesce(
        F.abs(off(h)) > F.col("total") * drift_percent, F.lit(False)))
    rows = rows.where(drifted).select("portfolio_id", "customer_id", "total",
                                      F.explode("holdings").alias("h"))
    order, total = off(F.col("h")), F.col("total")
    return rows.where(F.abs(order) > total * least_percent).select(
        "h.holding_id", "portfolio_id", "customer_id", "h.asset_symbol",
        F.when(order > 0, "BUY").otherwise("SELL").alias("action"),
        _cents(F.abs(order)).alias("amount"),
        (_value(F.col("h")).cast("double") * 100 / total.cast("double")).alias("current_percent"),
        "h.target_allocation_percent")


def tax_loss_harvest(portfolios: DataFrame, as_of=None, min_loss: int = 1000,
                     min_days: int = 30) -> DataFrame:
    """Holdings with a loss above ``min_loss`` held for more than ``min_days`` days.

    Each comes with a similar fund to buy instead, if one is known.
    """
    rows = active_portfolios(portfolios).where(flag(F.col("tax_loss_harvesting_enabled"))).select(
        "portfolio_id", "customer_id", F.explode("holdings").alias("h"))
    loss = F.col("h.quantity") * (F.col("h.avg_cost_basis") - F.col("h.current_price"))
    instead = F.create_map(*[F.lit(x) for pair in HARVEST_REPLACEMENTS.items() for x in pair])
    held = F.datediff(date_lit(as_of), F.col("h.acquired_date"))
    return rows.where((loss > min_loss) & (held > min_days)).select(
        "h.holding_id", "portfolio_id", "customer_id", "h.asset_symbol", "h.asset_class",
        "h.acquired_date", F.round(loss, 2).cast("decimal(28,2)").alias("unrealized_loss"),
        F.try_element_at(instead, F.col("h.asset_symbol")).alias("replacement_symbol"))


def investment_goals(portfolios: DataFrame, as_of=None) -> DataFrame:
    """Whether each portfolio reaches its savings goal, and the monthly saving still needed.

    The projection uses the portfolio's own return, the saving plan the
    expected one.  After the target date the present value decides.
    """
    rows = active_portfolios(portfolios).where("target_amount > 0 and target_date is not null")
    value = (F.coalesce("cash_balance", F.lit(0)) + _total(F.col("holdings"))).cast("double")
    rows = rows.select(
        "portfolio_id", "customer_id", "primary_goal", "target_amount", "target_date",
        value.alias("current_value"), F.col("target_amount").cast("double").alias("target"),
        (F.datediff("target_date", date_lit(as_of)) / F.lit(365.25)).alias("years_remaining"),
        F.col("annualized_return").cast("double").alias("rate"))
    years, now, target = F.col("years_remaining"), F.col("current_value"), F.col("target")
    month = EXPECTED_RETURN / 12
    gap = target - now * F.pow(F.lit(1 + EXPECTED_RETURN), years)
    saving = gap * month / (F.pow(F.lit(1 + month), 12 * years) - 1)
    projected = F.when(years <= 0, now).when(
        F.col("rate") >= -100, now * F.pow(1 + F.col("rate") / 100, years))
    rows = rows.withColumns({
        "progress_percent": now * 100 / target, "projected_value": projected,
        "required_monthly_savings": F.when(years > 0, F.when(gap <= 0, 0.0).otherwise(saving))})
    return rows.select(
        "portfolio_id", "customer_id", "primary_goal", "target_amount", "target_date",
        "current_value", "progress_percent", "years_remaining", "projected_value",
        (F.col("projected_value") >= target).alias("on_track"), "required_monthly_savings")
