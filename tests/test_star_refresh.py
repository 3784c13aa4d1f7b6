"""The stored star schema after several loads equals that of one run, and keeps its keys."""

from __future__ import annotations

from ledgerlake.plans import star_refresh

KEYS = ["customer_sk", "account_sk"]


def version_keys(tables, name, key, sk):
    rows = tables.read(name).select(key, "effective_from", sk).collect()
    assert len({r[sk] for r in rows}) == len(rows)
    return {(r[key], r["effective_from"]): r[sk] for r in rows}


def test_a_version_keeps_its_key_while_a_late_extract_hides_it(spark, tmp_path):
    run = star_refresh.StarRun(spark, str(tmp_path), str(tmp_path / "stored"))
    schema = "customer_sk long, customer_id string, effective_from int"

    def keys(*versions):
        rows = spark.createDataFrame([(None, *v) for v in versions], schema)
        return {tuple(r)[1:]: r["customer_sk"] for r in run.with_lasting_keys(
            rows, "customer_id", "customer_sk").collect()}

    first = keys(("a", 1), ("a", 3), (None, None))
    hidden = keys(("a", 1), ("a", 2), (None, None))
    last = keys(("a", 1), ("a", 2), ("a", 3), (None, None))
    assert len(set(last.values())) == 4
    assert last == first | hidden
