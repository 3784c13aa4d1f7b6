"""Shared inputs of query-level jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import cleanse
from ledgerlake.sources.tables import BankTables


SILVER_TABLES = {"customers": "silver_customers", "accounts": "silver_accounts",
                 "transactions": "silver_transactions", "loans": "silver_loans",
                 "cards": "silver_credit_cards"}


class Layers:
    """Bronze tables of one folder plus the silver tables derived from them.

    Each silver table is one lazy plan; a job that uses it twice shares the
    plan and Spark reuses the exchange where the plans are identical.  With
    ``silver_dir`` (written by :func:`ledgerlake.plans.materialize.write_silver`)
    the silver tables are read instead of recomputed, so date and key
    predicates of gold jobs reach the Parquet scan and prune day partitions.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of=None,
                 silver_dir: str | None = None):
        self.spark = spark
        self.bronze = BankTables(spark, source_dir)
        self.as_of = as_of
        self.silver = BankTables(spark, silver_dir) if silver_dir else None

    def _stored(self, name: str) -> DataFrame | None:
        if self.silver is None:
            return None
        return self.silver.table(SILVER_TABLES[name])

    @cached_property
    def customers(self) -> DataFrame:
        stored = self._stored("customers")
        return stored if stored is not None else \
            cleanse.customers_clean(self.bronze.customers, self.as_of)

    @cached_property
    def accounts(self) -> DataFrame:
        stored = self._stored("accounts")
        return stored if stored is not None else \
            cleanse.accounts_clean(self.bronze.accounts, self.as_of)

    @cached_property
    def transactions(self) -> DataFrame:
        stored = self._stored("transactions")
        if stored is not None:
            return stored.drop("transaction_day")
        return cleanse.transactions_clean(self.bronze.bank_transactions, self.as_of)

    @cached_property
    def transactions_lean(self) -> DataFrame:
        """Silver transactions without the 24-hour velocity columns (same rows)."""
        stored = self._stored("transactions")
        if stored is not None:
            # The day column stays so that date windows prune partitions.
            return stored.drop(*cleanse.VELOCITY_COLUMNS)
        return cleanse.transactions_clean(self.bronze.bank_transactions, self.as_of,
                                          velocity=False)

    @cached_property
    def loans(self) -> DataFrame:
        stored = self._stored("loans")
        return stored if stored is not None else \
            cleanse.loans_clean(self.bronze.loans, self.as_of)

    @cached_property
    def cards(self) -> DataFrame:
        stored = self._stored("cards")
        return stored if stored is not None else \
            cleanse.credit_cards_clean(self.bronze.credit_cards, self.as_of)


def touching(df: DataFrame, id_col: str, subject_ids: DataFrame,
             owner_col: str = "customer_id") -> DataFrame:
    """All extracts of every record that ever belonged to one of the subjects.

    Cleaning keeps the newest extract per record and a customer's velocity
    depends only on that customer's records, so silver rows of the subjects
    computed from this restriction equal the unrestricted ones; the semi
    joins against the (small) subject list run before any shuffle of the
    large table.
    """
    ids = df.join(subject_ids, owner_col, "left_semi").select(id_col).distinct()
    return df.join(ids, id_col, "left_semi")


class SubjectLayers(Layers):
    """Layers whose bronze tables are restricted to a set of customers."""

    def __init__(self, spark: SparkSession, source_dir: str, subject_ids: DataFrame,
                 as_of=None):
        super().__init__(spark, source_dir, as_of)
        self.subjects = subject_ids.select("customer_id").where(
            subject_ids["customer_id"].isNotNull()).distinct()
        self._ids = {"customers": "customer_id", "accounts": "account_id",
                     "bank_transactions": "transaction_id", "loans": "loan_id",
                     "credit_cards": "card_id"}

    def table(self, name: str) -> DataFrame:
        df = self.bronze.table(name)
        if name in self._ids:
            return touching(df, self._ids[name], self.subjects)
        return df

    @cached_property
    def customers(self) -> DataFrame:
        return cleanse.customers_clean(self.table("customers"), self.as_of)

    @cached_property
    def accounts(self) -> DataFrame:
        return cleanse.accounts_clean(self.table("accounts"), self.as_of)

    @cached_property
    def transactions(self) -> DataFrame:
        return cleanse.transactions_clean(self.table("bank_transactions"), self.as_of)

    @cached_property
    def transactions_lean(self) -> DataFrame:
        return cleanse.transactions_clean(self.table("bank_transactions"), self.as_of,
                                          velocity=False)

    @cached_property
    def loans(self) -> DataFrame:
        return cleanse.loans_clean(self.table("loans"), self.as_of)

    @cached_property
    def cards(self) -> DataFrame:
        return cleanse.credit_cards_clean(self.table("credit_cards"), self.as_of)
