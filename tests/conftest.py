"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.session import build_session

BANK_TABLES = ["customers", "accounts", "bank_transactions", "loans", "credit_cards"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ledgerlake-test-ckpt-")
    session = build_session("local[4]", "ledgerlake-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlake-test-")


@pytest.fixture(scope="session")
def loads(spark, data_root, tmp_path_factory):
    """Raw tables of two weeks dealt to two loads; a transaction of the first moves to a new day."""
    base = tmp_path_factory.mktemp("loads")
    paths = []
    for load in range(2):
        for table in BANK_TABLES:
            rows = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet"))
            part = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == load)
            if table == "bank_transactions":
                day = F.col("transaction_date")
                part = part.where(day.isNull() | day.between("2024-03-01", "2024-03-15"))
                moved = rows.limit(1).withColumns({
                    "transaction_id": F.lit("MOVED"), "amount": F.lit(12.5),
                    "transaction_date": F.lit(f"203{load}-05-05").cast("timestamp"),
                    "updated_at": F.lit(f"203{load}-05-06").cast("timestamp")})
                part = part.unionByName(moved)
            path = str(base / f"load{load}" / f"{table}.parquet")
            part.coalesce(1).write.parquet(path)
            paths.append((load, table, path))
    return paths
