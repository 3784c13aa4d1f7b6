"""Automated investing: risk profiles, allocations, optimisation, rebalancing, goals.

Each operator covers a whole table of investors or portfolios.  The only
Python step is the per-portfolio weight optimisation, run with NumPy in
``groupBy().applyInPandas`` on one portfolio's return history at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import first_match, flag, ts_lit


def investor_risk_profile(answers: DataFrame) -> DataFrame:
    """Risk score and tolerance from questionnaire answers.

    ``answers``: customer_id, age, time_horizon_years, investment_experience,
    market_drop_reaction, income_stability, has_emergency_fund.
    """
    age = F.coalesce(F.col("age"), F.lit(30))
    horizon = F.coalesce(F.col("time_horizon_years"), F.lit(10))
    exp, react = F.col("investment_experience"), F.col("market_drop_reaction")
    stab = F.col("income_stability")
    score = (first_match((age < 30, 20), (age < 40, 15), (age < 50, 10), (age < 60, 5),
                         otherwise=0)
             + first_match((horizon > 20, 20), (horizon > 10, 15), (horizon > 5, 10),
                           otherwise=5)
             + first_match((exp == "EXPERT", 15), (exp == "INTERMEDIATE", 10), otherwise=5)
             + first_match((react == "BUY_MORE", 25), (react == "HOLD_STEADY", 15),
                           (react == "SELL_SOME", 5), otherwise=0)
             + first_match((stab == "VERY_STABLE", 10), (stab == "STABLE", 7),
                           (stab == "MODERATE", 4), otherwise=0)
             + F.when(flag(F.col("has_emergency_fund")), 10).otherwise(0))
    out = answers.withColumns({"age_used": age, "horizon_used": horizon,
                               "risk_score": score.cast("int")})
    s = F.col("risk_score")
    return out.withColumn("risk_tolerance", first_match(
        (s >= 70, "AGGRESSIVE"), (s >= 40, "MODERATE"), otherwise="CONSERVATIVE"))


def target_allocation(profiles: DataFrame) -> DataFrame:
    """Age rule: stocks = min(100 - age, 90)/100, scaled by horizon, clamped to 0.1-0.9."""
    age, horizon = F.col("age_used"), F.col("horizon_used")
    base = F.least(F.lit(100) - age, F.lit(90)).cast("double") / F.lit(100.0)
    adj = F.when(horizon < 5, base * F.lit(0.7)).when(horizon > 20, base * F.lit(1.1)) \
           .otherwise(base)
    stocks = F.greatest(F.lit(0.1), F.least(F.lit(0.9), adj))
    out = profiles.withColumn("stocks", stocks)
    rest = F.lit(1.0) - F.col("stocks")
    return out.withColumns({"bonds": rest * F.lit(0.7), "cash": rest * F.lit(0.25),
                            "alternatives": rest * F.lit(0.05)})


# Model funds per asset class and their share of it.
MODEL_FUNDS = [("VTI", "stocks", 0.7), ("VXUS", "stocks", 0.3), ("BND", "bonds", 1.0),
               ("VTIP", "alternatives", 1.0)]


def initial_portfolios(allocations: DataFrame, deposits: DataFrame) -> DataFrame:
    """Target holdings of a new all-cash taxable portfolio per customer."""
    j = allocations.drop("initial_deposit").join(
        deposits.select("customer_id", "initial_deposit"), "customer_id")
    funds = F.array(*[F.struct(F.lit(sym).alias("asset_symbol"), F.lit(cls).alias("asset_class"),
                               (F.col(cls) * F.lit(share)).alias("target_fraction"))
                      for sym, cls, share in MODEL_FUNDS])
    rows = j.select("customer_id", "initial_deposit", F.inline(funds))
    return rows.where(F.col("target_fraction") > 0).select(
        F.concat(F.lit("PORT_"), F.col("customer_id")).alias("portfolio_id"), "customer_id",
        F.lit("TAXABLE").alias("account_type"), "asset_symbol", "asset_class",
        (F.col("target_fraction") * F.lit(100.0)).alias("target_allocation_percent"),
        (F.col("initial_deposit") * F.col("target_fraction")).alias("target_value"))


def project_capped_simplex(v: np.ndarray, cap: float) -> np.ndarray:
    """Euclidean projection onto {w : sum w = 1, 0 <= w <= cap} (bisection on the shift)."""
    lo, hi = v.min() - cap - 1.0, v.max() + 1.0
    for _ in range(100):
        mid = (lo + hi) / 2
        if np.clip(v - mid, 0.0, cap).sum() > 1.0:
            lo = mid
        else:
            hi = mid
    return np.clip(v - (lo + hi) / 2, 0.0, cap)


def max_sharpe_weights(mu: np.ndarray, cov: np.ndarray, cap: float = 0.4,
                       steps: int = 2000, lr: float = 0.05) -> np.ndarray | None:
    """Projected gradient ascent of w.mu / sqrt(w'Sw) from equal weights."""
    n = len(mu)
    if n * cap < 1.0 - 1e-12:
        return None
    w = np.full(n, 1.0 / n)
    for _ in range(steps):
        var = float(w @ cov @ w)
        if var <= 0:
            break
        sd = np.sqrt(var)
        grad = mu / sd - (w @ mu) * (cov @ w) / (sd ** 3)
        nxt = project_capped_simplex(w + lr * grad, cap)
        if np.abs(nxt - w).max() < 1e-10:
            w = nxt
            break
        w = nxt
    return w


OPT_SCHEMA = ("portfolio_id string, asset_symbol string, weight double, expected_return double, "
              "feasible boolean")


def _optimise_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pid = pdf["portfolio_id"].iloc[0]
    wide = pdf.pivot_table(index="return_date", columns="asset_symbol", values="daily_return")
    wide = wide.dropna()
    symbols = list(wide.columns)
    if len(wide) < 2 or len(symbols) < 3:
        return pd.DataFrame({"portfolio_id": pid, "asset_symbol": symbols or [None],
                             "weight": np.nan, "expected_return": np.nan, "feasible": False})
    mu = wide.mean().to_numpy()
    cov = np.cov(wide.to_numpy(), rowvar=False)
    w = max_sharpe_weights(mu, cov)
    return pd.DataFrame({"portfolio_id": pid, "asset_symbol": symbols,
                         "weight": w if w is not None else np.nan, "expected_return": mu,
                         "feasible": w is not None})


def optimize_portfolios(returns: DataFrame, holdings: DataFrame) -> DataFrame:
    """Max-Sharpe weights (each 0-0.4, summing to 1) per portfolio.

    ``returns``: asset_symbol, return_date, daily_return.  ``holdings``:
    portfolio_id, asset_symbol.  Each portfolio's history is joined to it
    and optimised in its own group; fewer than three assets is infeasible.
    """
    series = holdings.select("portfolio_id", "asset_symbol").distinct() \
                     .join(returns, "asset_symbol")
    return series.groupBy("portfolio_id").applyInPandas(_optimise_group, OPT_SCHEMA)


def rebalance_needed(holdings: DataFrame, threshold_points: float = 5.0) -> DataFrame:
    drift = F.abs(F.col("current_allocation_percent") - F.col("target_allocation_percent"))
    return holdings.groupBy("portfolio_id").agg(F.max(drift).alias("max_drift")) \
                   .withColumn("needs_rebalance", F.col("max_drift") > threshold_points)


def rebalance_trades(holdings: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    totals = holdings.groupBy("portfolio_id").agg(F.sum("market_value").alias("portfolio_value"))
    j = holdings.join(totals, "portfolio_id")
    trade = (F.col("portfolio_value") * F.col("target_allocation_percent") / F.lit(100.0)
             - F.col("market_value"))
    out = j.withColumn("_trade", trade).where(
        F.abs(F.col("_trade")) > F.col("portfolio_value") * F.lit(min_fraction))
    return out.select("portfolio_id", "asset_symbol",
                      F.when(F.col("_trade") > 0, "BUY").otherwise("SELL").alias("action"),
                      F.abs(F.col("_trade")).alias("trade_amount"), "portfolio_value")


# Tax-loss harvesting replacements: sold fund -> similar fund.
HARVEST_REPLACEMENTS = {"VTI": "SCHB", "VOO": "IVV", "BND": "AGG"}


def tax_loss_harvest(holdings: DataFrame, as_of=None, min_loss: float = 1000.0,
                     min_days: int = 30) -> DataFrame:
    held_days = F.datediff(F.to_date(ts_lit(as_of)), F.col("acquired_date"))
    cands = holdings.where((F.col("unrealized_gain_loss") < -min_loss) & (held_days > min_days))
    repl = F.create_map(*[x for k, v in HARVEST_REPLACEMENTS.items() for x in (F.lit(k), F.lit(v))])
    return cands.select("portfolio_id", "asset_symbol", "unrealized_gain_loss",
                        held_days.alias("days_held"),
                        repl[F.col("asset_symbol")].alias("replacement_symbol"))


def required_savings(goals: DataFrame, rate: float = 0.07) -> DataFrame:
    """Monthly saving that closes the gap to a goal at an annual return ``rate``."""
    years = F.col("years_to_goal").cast("double")
    gap = F.col("target_amount") - F.col("current_savings") * F.pow(F.lit(1 + rate), years)
    monthly = gap * F.lit(rate / 12) / (F.pow(F.lit(1 + rate / 12), F.lit(12.0) * years) - 1)
    return goals.withColumn("gap", gap).withColumn(
        "monthly_saving", F.when(F.col("gap") > 0, monthly).otherwise(0.0))


def goal_progress(portfolios: DataFrame, goals: DataFrame, as_of=None) -> DataFrame:
    j = goals.join(portfolios.select("portfolio_id", "current_value", "expected_return_pct"),
                   "portfolio_id")
    years = F.datediff(F.col("target_date"), F.to_date(ts_lit(as_of))) / F.lit(365.25)
    projected = F.col("current_value") * F.pow(
        F.lit(1.0) + F.col("expected_return_pct") / F.lit(100.0), years)
    out = j.withColumns({"years_left": years, "projected_value": projected,
                         "progress_pct": F.lit(100.0) * F.col("current_value")
                         / F.col("target_amount")})
    return out.withColumn("on_track", F.col("projected_value") >= F.col("target_amount"))
