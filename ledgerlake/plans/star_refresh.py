"""The star schema as stored tables that follow the raw tables.

A run first brings stored silver up to date, then the dimensions, then the
facts that look their keys up.  The type-2 dimensions are built from all raw
extracts, so it does not matter in which order these arrive.  The surrogate
key of each version is kept in a table that only grows: a version has the
same key in every run, also when a late extract removes it for a while.

Facts of transactions are stored by day.  A run writes again the days that a
load touches and those with transactions of a customer or account whose
current key has changed, such as one that arrived after its transactions.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import history, star
from ledgerlake.plans.common import Layers
from ledgerlake.plans.nightly import NightlyRun, near
from ledgerlake.session import scratch_path

#: Tables of the star schema with the tables that each is built from.
DIMENSIONS = {
    "dim_date": ["bank_transactions"],
    "dim_customer": ["customers"],
    "dim_account": ["accounts"],
    "dim_merchant": ["silver_transactions"],
    "dim_product": ["silver_accounts", "silver_loans", "silver_credit_cards"],
    "dim_branch": ["silver_accounts"],
}
FACTS = {
    "fact_transactions": ["silver_transactions", "dim_customer", "dim_account", "dim_merchant"],
    "fact_account_daily_snapshot": ["silver_transactions"],
    "fact_loan_performance": ["silver_loans", "dim_customer"],
    "fact_credit_card_usage": ["silver_transactions", "silver_credit_cards"],
}


class StarRun(NightlyRun):
    """One run that stores the star schema in a folder of its own."""

    def __init__(self, spark: SparkSession, source_dir: str, folder: str, as_of=None):
        super().__init__(spark, source_dir, folder, as_of)
        #: Days on which transactions have a customer or account with a new current key.
        self.days_of_new_keys: set[str] = set()

    def with_lasting_keys(self, versions: DataFrame, key: str, sk: str) -> DataFrame:
        """Versions with the surrogate keys of earlier runs; new versions get the next ones."""
        name = f"{sk}_of_versions"
        versions = versions.drop(sk).checkpoint()
        found, start = versions.select(key, "effective_from"), 1
        known = self.stored.read(name) if self.stored.has(name) else None
        if known is not None:
            found = found.join(known, self._same_version(found, known, key), "left_anti")
            start = (known.agg(F.max(sk)).first()[0] or 0) + 1
        if known is None or not found.isEmpty():
            history.assign_surrogate_keys(
                found, [key, F.col("effective_from").asc_nulls_first()], sk, start).write.mode(
                "append").parquet(self.stored.path(name))
        known = self.stored.read(name)
        return versions.join(known, self._same_version(versions, known, key)).select(
            known[sk], *[versions[c] for c in versions.columns])

    @staticmethod
    def _same_version(a: DataFrame, b: DataFrame, key: str):
        return a[key].eqNullSafe(b[key]) & a["effective_from"].eqNullSafe(b["effective_from"])

    def write_history(self, name: str, versions: DataFrame, key: str, sk: str) -> None:
        """Store a type-2 dimension and note the days whose facts need its new keys."""
        rows = self.with_lasting_keys(versions, key, sk).checkpoint()
        if self.stored.has(name) and self.parts.get("bank_transactions") is not None:
            current = rows.where("is_current").select(key, sk)
            changed = current.join(self.stored.read(name).where("is_current").select(key, sk),
                                   [key, sk], "left_anti")
            days = self.stored.read("silver_transactions").join(changed, key, "left_semi").select(
                F.col("transaction_day").cast("string")).distinct()
            self.days_of_new_keys.update(r[0] for r in days.collect())
        self.stored.write(name, rows)

    def write_dimension(self, name: str) -> None:
        layers = Layers(self.spark, self.source_dir, self.as_of, silver_dir=self.stored.folder)
        if name == "dim_customer":
            self.write_history(name, history.scd2_customer(layers.bronze.customers),
                               "customer_id", "customer_sk")
        elif name == "dim_account":
            self.write_history(name, history.scd2_account(layers.bronze.accounts),
                               "account_id", "account_sk")
        elif name == "dim_date":
            self.stored.write(name, star.dim_date(self.spark,
                                                  events=layers.bronze.bank_transactions))
        elif name == "dim_merchant":
            self.stored.write(name, star.dim_merchant(self.stored.read("silver_transactions"),
                                                      self.as_of))
        elif name == "dim_product":
            self.stored.write(name, star.dim_product(self.spark, self.as_of,
                                                     star.holdings(layers.accounts, layers.loans,
                                                                   layers.cards)))
        else:
            self.stored.write(name, star.dim_branch(layers.accounts, self.as_of))

    def write_fact(self, name: str) -> None:
        read = self.stored.read
        if name == "fact_loan_performance":
            self.stored.write(name, star.fact_loan_performance(read("silver_loans"),
                                                               read("dim_customer")))
            return
        parts, days = self.parts["bank_transactions"], None
        new_cards = name == "fact_credit_card_usage" and self.files["credit_cards"]
        if parts is not None and self.stored.has(name) and not new_cards:
            days = {p[4:] for p in near(parts, 0, 1)}
            if name == "fact_transactions":
                days |= self.days_of_new_keys
            if not days:
                return
        rows = read("silver_transactions")
        if days is not None:
            rows = rows.where(F.col("transaction_day").cast("string").isin(sorted(days)))
        if name == "fact_transactions":
            fact = star.fact_transactions(rows, read("dim_customer"), read("dim_account"),
                                          read("dim_merchant"))
        elif name == "fact_account_daily_snapshot":
            fact = star.fact_account_daily_snapshot(rows)
        else:
            fact = star.fact_credit_card_usage(rows, read("silver_credit_cards"))
        keys = None if days is None else sorted(d.replace("-", "") for d in days)
        self.stored.replace_parts(name, fact, "date_key", keys)

    def build_tables(self) -> None:
        for name, needs in DIMENSIONS.items():
            self.attempt(name, needs, lambda: self.write_dimension(name))
        for name, needs in FACTS.items():
            self.attempt(name, needs, lambda: self.write_fact(name))

    def report(self) -> DataFrame:
        """Rows of each table, and those without a customer; null for tables that failed."""
        rows = []
        for kind, names in (("dimension", DIMENSIONS), ("fact", FACTS)):
            for name in names:
                count = without = None
                if name not in self.failed:
                    table = self.stored.read(name)
                    if "customer_sk" in table.columns:
                        count, without = table.agg(
                            F.count("*"), F.count_if(F.col("customer_sk").isNull())).first()
                    else:
                        count = table.count()
                rows.append((name, kind, count, without))
        return self.spark.createDataFrame(
            rows, "table_name string, table_kind string, row_count long, "
            "rows_without_customer long").coalesce(1)


def star_schema_refresh(spark: SparkSession, source_dir: str, as_of=None,
                        folder: str | None = None) -> DataFrame:
    """Bring the stored star schema up to date and report what each table holds.

    Raw rows may come in any order and number of loads.  Surrogate keys stay
    the same from run to run, and running again changes nothing.  ``folder``
    holds the stored tables of this job alone; without it they go to a new
    folder under the shared checkpoint folder.
    """
    folder = folder or scratch_path(spark, f"star-{uuid4().hex}")
    return StarRun(spark, source_dir, folder, as_of).run()
