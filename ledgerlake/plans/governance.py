"""Per-role extracts, row filters and principal resolution.

Each job takes a ``who`` (:class:`ledgerlake.functions.masks.Principal`);
the defaults below are the role each extract is most often run for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.masks import Principal
from ledgerlake.operators import governance, history, star
from ledgerlake.operators.fraud import fraud_alerts as _fraud_alerts
from ledgerlake.plans.common import Layers

SERVICE = Principal("CUSTOMER_SERVICE")
RISK = Principal("RISK_MANAGER")
ANALYST = Principal("DATA_ANALYST")


def _dims(layers: Layers):
    return (history.scd2_customer(layers.bronze.customers),
            history.scd2_account(layers.bronze.accounts))


def _alerts(layers: Layers) -> DataFrame:
    return _fraud_alerts(layers.transactions, layers.customers, layers.accounts, layers.as_of)


def customers_masked(spark: SparkSession, source_dir: str, as_of=None,
                     who: Principal = SERVICE) -> DataFrame:
    """Current customers with contact, identity, score and income masked for ``who``."""
    dim_c, _ = _dims(Layers(spark, source_dir, as_of))
    return governance.customers_masked(dim_c, who)


def accounts_masked(spark: SparkSession, source_dir: str, as_of=None,
                    who: Principal = SERVICE) -> DataFrame:
    """Silver accounts with number and balances masked for ``who``."""
    return governance.accounts_masked(Layers(spark, source_dir, as_of).accounts, who)


def transactions_masked(spark: SparkSession, source_dir: str, as_of=None,
                        who: Principal = ANALYST) -> DataFrame:
    """Silver transactions with amounts and fraud score masked for ``who``."""
    return governance.transactions_masked(Layers(spark, source_dir, as_of).transactions_lean, who)


def fraud_alerts_masked(spark: SparkSession, source_dir: str, as_of=None,
                        who: Principal = RISK) -> DataFrame:
    """Fraud alerts with amount, score and merchant masked for ``who``."""
    return governance.fraud_alerts_masked(_alerts(Layers(spark, source_dir, as_of)), who)


def loans_masked(spark: SparkSession, source_dir: str, as_of=None,
                 who: Principal = SERVICE) -> DataFrame:
    """Loan fact with amounts masked and risk measures restricted for ``who``."""
    layers = Layers(spark, source_dir, as_of)
    dim_c, _ = _dims(layers)
    fact = star.fact_loan_performance(layers.loans, dim_c)
    return governance.loans_masked(fact, layers.loans, who)


def customers_secure(spark: SparkSession, source_dir: str, as_of=None,
                     who: Principal = SERVICE) -> DataFrame:
    """Current customers ``who`` may see."""
    dim_c, dim_a = _dims(Layers(spark, source_dir, as_of))
    return governance.customers_secure(dim_c, dim_a, who)


def accounts_secure(spark: SparkSession, source_dir: str, as_of=None,
                    who: Principal = Principal("BRANCH_MANAGER", "BR0001")) -> DataFrame:
    """Current accounts ``who`` may see."""
    _, dim_a = _dims(Layers(spark, source_dir, as_of))
    return governance.accounts_secure(dim_a, who)


def transactions_secure(spark: SparkSession, source_dir: str, as_of=None,
                        who: Principal = SERVICE) -> DataFrame:
    """Silver transactions ``who`` may see (bronze columns)."""
    layers = Layers(spark, source_dir, as_of)
    _, dim_a = _dims(layers)
    txns = layers.transactions_lean.select(*layers.bronze.bank_transactions.columns)
    return governance.transactions_secure(txns, dim_a, who, as_of)


def fraud_alerts_secure(spark: SparkSession, source_dir: str, as_of=None,
                        who: Principal = RISK) -> DataFrame:
    """Fraud alerts ``who`` may see."""
    layers = Layers(spark, source_dir, as_of)
    _, dim_a = _dims(layers)
    return governance.fraud_alerts_secure(_alerts(layers), dim_a, who)


def loans_secure(spark: SparkSession, source_dir: str, as_of=None,
                 who: Principal = RISK) -> DataFrame:
    """Loan fact rows ``who`` may see."""
    layers = Layers(spark, source_dir, as_of)
    dim_c, _ = _dims(layers)
    fact = star.fact_loan_performance(layers.loans, dim_c)
    return governance.loans_secure(fact, layers.loans, who)


def customers_fully_protected(spark: SparkSession, source_dir: str, as_of=None,
                              who: Principal = SERVICE) -> DataFrame:
    """The customer row filter and masks together for ``who``."""
    dim_c, dim_a = _dims(Layers(spark, source_dir, as_of))
    return governance.customers_fully_protected(dim_c, dim_a, who)


def resolve_principals(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Role, active branch and region, and assigned customers of each staff user."""
    return governance.staff_principals(Layers(spark, source_dir, as_of).bronze.staff_directory)


def staff_access_review(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Role, branch and region of each staff user, and how much the row filters show them."""
    layers = Layers(spark, source_dir, as_of)
    return governance.staff_access_review(
        governance.staff_principals(layers.bronze.staff_directory), *_dims(layers))
