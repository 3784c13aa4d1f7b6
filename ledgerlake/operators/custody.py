"""Crypto custody: wallet positions, withdrawal limits and ordered withdrawals.

Withdrawals of one wallet must be decided in order, because a refused
request consumes nothing; a running sum cannot express that.  The fold
runs in ``mapInPandas`` over partitions clustered and sorted by wallet, so
only one wallet's running balance is held at a time and a busy wallet
streams through its task instead of being collected.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import flag
from ledgerlake.operators.dedupe import latest_per_key

COIN = "decimal(28,18)"
#: Leaves room for the sum of three balances with all their places.
BALANCE = "decimal(36,18)"


def latest_wallets(wallets: DataFrame) -> DataFrame:
    """The newest extract of each wallet, with ``total_balance``.

    Missing balances count as 0.  A missing status or limit stays missing, so
    such a wallet is not active, or no withdrawal is within its limit.
    """
    parts = ["available_balance", "pending_balance", "locked_balance"]
    rows = latest_per_key(wallets, "wallet_id").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast(BALANCE) for c in parts})
    return rows.withColumn("total_balance", F.col(parts[0]) + F.col(parts[1]) + F.col(parts[2]))


def check_withdrawal_limit(requests: DataFrame, wallets: DataFrame,
                           txns: DataFrame) -> DataFrame:
    """Each request with its wallet's available balance and whether the USD
    withdrawn that UTC day plus this request stays within the daily limit."""
    done = (txns.where((F.col("status") == "CONFIRMED") & (F.col("transaction_type") == "WITHDRAWAL"))
                .groupBy("wallet_id", F.to_date("initiated_at").alias("day"))
                .agg(F.sum("amount_usd").alias("withdrawn_today_usd")))
    r = requests.withColumn("day", F.to_date("initiated_at"))
    j = r.join(wallets.select("wallet_id", "available_balance", "daily_withdrawal_limit_usd"),
               "wallet_id", "left").join(done, ["wallet_id", "day"], "left")
    used = F.coalesce(F.col("withdrawn_today_usd"), F.lit(0))
    return j.select("transaction_id", "wallet_id", "amount", "amount_usd", "available_balance",
                    used.alias("withdrawn_today_usd"),
                    flag(used + F.coalesce(F.col("amount_usd"), F.lit(0))
                         <= F.col("daily_withdrawal_limit_usd")).alias("within_daily_limit"))


FOLD_SCHEMA = ("transaction_id string, wallet_id string, customer_id string, "
               "initiated_at timestamp, amount decimal(28,18), accepted boolean, "
               "refusal_reason string, available_after decimal(28,18), "
               "pending_after decimal(28,18), new_status string")


def _fold(batches):
    wallet, avail, pending = None, Decimal(0), Decimal(0)
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if row.wallet_id != wallet:
                wallet = row.wallet_id
                avail = Decimal(row.available_balance) if row.available_balance is not None \
                    and not pd.isna(row.available_balance) else None
                pending = Decimal(row.pending_balance) if row.pending_balance is not None \
                    and not pd.isna(row.pending_balance) else Decimal(0)
            amount = Decimal(row.amount)
            if row.wallet_status != "ACTIVE" or avail is None:
                ok, why = False, "WALLET_NOT_ACTIVE"
            elif amount > avail:
                ok, why = False, "INSUFFICIENT_BALANCE"
            elif not bool(row.kyc_verified) or pd.isna(row.kyc_verified):
                ok, why = False, "KYC_NOT_VERIFIED"
            else:
                ok, why = True, None
                avail -= amount
                pending += amount
            out.append((row.transaction_id, row.wallet_id, row.customer_id, row.initiated_at,
                        amount, ok, why, avail, pending, "PENDING" if ok else "REJECTED"))
        yield pd.DataFrame(out, columns=[f.split()[0] for f in FOLD_SCHEMA.split(", ")])


def process_withdrawals(requests: DataFrame, wallets: DataFrame) -> DataFrame:
    """Decide withdrawal requests in (initiated_at, transaction_id) order per wallet.

    A request needs an ACTIVE wallet, enough available balance and a
    KYC-verified owner.  An accepted request moves its amount from
    available to pending; a refusal consumes nothing.
    """
    w = wallets.select("wallet_id", "wallet_status", "available_balance", "pending_balance",
                       "kyc_verified")
    j = requests.select("transaction_id", "wallet_id", "customer_id", "initiated_at",
                        F.col("amount").cast(COIN).alias("amount")) \
                .join(w, "wallet_id", "left")
    ordered = j.repartition("wallet_id").sortWithinPartitions(
        "wallet_id", F.col("initiated_at").asc_nulls_first(), "transaction_id")
    return ordered.mapInPandas(_fold, FOLD_SCHEMA)


def withdrawal_audit_rows(decisions: DataFrame) -> DataFrame:
    return decisions.where("accepted").select(
        F.concat(F.lit("WITHDRAWAL:"), F.col("transaction_id")).alias("event_id"),
        "customer_id", "wallet_id", F.lit("CRYPTO_WITHDRAWAL").alias("event_type"),
        F.col("initiated_at").alias("event_timestamp"), "amount")


def customer_crypto_holdings(wallets: DataFrame, dim_customer: DataFrame) -> DataFrame:
    cur = dim_customer.where("is_current").select("customer_id")
    act = wallets.where(F.col("wallet_status") == "ACTIVE").join(cur, "customer_id")
    return act.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("wallets"),
        F.sum("balance_usd").alias("total_usd"),
        F.sort_array(F.collect_list(F.struct("currency", "total_balance", "balance_usd")))
         .alias("holdings"))


def cold_storage_summary(wallets: DataFrame) -> DataFrame:
    """Active cold wallets by chain and currency, from the latest row of each wallet."""
    cold = wallets.where((F.col("wallet_status") == "ACTIVE") & (F.col("wallet_type") == "COLD"))
    usd = F.sum("balance_usd").cast("decimal(28,2)")
    priced = F.count("balance_usd").cast("decimal(9,0)")
    return cold.groupBy("blockchain", "currency").agg(
        F.count(F.lit(1)).alias("wallet_count"),
        F.sum("total_balance").cast("decimal(38,18)").alias("total_balance"),
        usd.alias("total_balance_usd"),
        F.when(priced > 0, F.round(usd / priced, 6)).cast("decimal(22,6)")
        .alias("avg_balance_usd"))
