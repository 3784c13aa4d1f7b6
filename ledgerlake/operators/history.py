"""Type-2 history (slowly changing dimensions) without MERGE.

A merge takes the current dimension and a batch of source states and
returns the whole new dimension in one plan:

* states already applied (at or before a key's open version) are ignored,
  so re-merging a batch changes nothing;
* the remaining states of each key are ordered in time and compared
  null-safely with the state before them on the tracked attributes; since
  the open version always carries the tracked values of the latest state,
  comparing with the previous state is the same as comparing with the open
  version;
* each change closes the version before it and opens a new one.

Surrogate keys of existing versions never change; new versions receive dense
keys after the current maximum, assigned without range sampling or a
single-partition window (see :func:`assign_surrogate_keys`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

CUSTOMER_TRACKED = ["email", "phone", "address", "city", "state", "zip_code", "credit_score",
                    "customer_segment", "employment_status", "annual_income", "account_status"]
CUSTOMER_DIM_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone",
                        "date_of_birth", "address", "city", "state", "zip_code", "ssn_last_4",
                        "credit_score", "customer_segment", "employment_status", "annual_income",
                        "account_status"]
ACCOUNT_TRACKED = ["account_status", "balance", "interest_rate", "overdraft_protection"]
ACCOUNT_DIM_COLUMNS = ["account_id", "customer_id", "account_type", "account_status", "balance",
                       "interest_rate", "overdraft_protection", "branch_id"]


def assign_surrogate_keys(df: DataFrame, order_cols: list, sk_col: str,
                          start: F.Column | int = 1, partition_col: str | None = None,
                          partitions: int | None = None) -> DataFrame:
    """Add ``sk_col``: dense unique keys start, start + 1, ... for the rows of ``df``.

    Rows fall into a fixed number of buckets by a hash of ``partition_col``
    (default the first order column); a row's key is the number of rows in
    lower buckets plus its position in its own bucket, in ``order_cols``
    order.  The bucket counts are one small broadcast table, every
    expression is deterministic (a recomputed partition gets the same keys),
    and no task holds more than its bucket: there is no range sampling and
    no global window.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    part = partition_col or (order_cols[0] if isinstance(order_cols[0], str) else None)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(F.col(part)) if part else F.xxhash64(*order), F.lit(n))
    keyed = df.withColumn("_sk_b", bucket)
    local = F.row_number().over(Window.partitionBy("_sk_b").orderBy(*order))
    counts = keyed.groupBy("_sk_b").agg(F.count(F.lit(1)).alias("_sk_n"))
    # One row per bucket: this window sees at most a few thousand rows.
    offsets = counts.withColumn(
        "_sk_off", F.coalesce(F.sum("_sk_n").over(
            Window.orderBy("_sk_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    out = keyed.withColumn("_sk_local", local).join(
        F.broadcast(offsets.select("_sk_b", "_sk_off")), "_sk_b")
    out = out.withColumn(sk_col, (start_col + F.col("_sk_off") + F.col("_sk_local") - 1)
                         .cast(LongType()))
    return out.drop("_sk_b", "_sk_local", "_sk_off")


def scd2_merge(dim: DataFrame | None, states: DataFrame, key: str, tracked: list[str],
               columns: list[str], time_col: str, sk_col: str) -> DataFrame:
    """Merge source ``states`` (one per key and ``time_col``) into ``dim``.

    ``dim`` has ``sk_col``, ``columns``, effective_from, effective_to and
    is_current; pass ``None`` for the first build.
    """
    incoming = (states.select(*columns, F.col(time_col).alias("effective_from"))
                      .dropDuplicates([key, "effective_from"]))
    first_build = dim is None
    if first_build:
        # No history yet: every state is new, nothing is closed or kept.
        timeline = incoming.withColumn(sk_col, F.lit(None).cast(LongType()))
    else:
        current = dim.where(F.col("is_current"))
        closed = dim.where(~F.col("is_current"))
        # States up to a key's latest change are already applied (idempotence).  That change may
        # be the end of its last version: old states don't reopen an erased or deleted key.
        opened_at = dim.groupBy(key).agg(
            F.max(F.greatest("effective_from", "effective_to")).alias("_open_from"))
        fresh = (incoming.join(opened_at, key, "left")
                         .where(F.col("_open_from").isNull()
                                | (F.col("effective_from") > F.col("_open_from")))
                         .drop("_open_from"))
        timeline = (current.select(*columns, "effective_from", sk_col)
                    .unionByName(fresh.withColumn(sk_col, F.lit(None).cast(LongType()))))
    w = Window.partitionBy(key).orderBy(F.col("effective_from").asc_nulls_first())
    # The tracked values as one column, compared with the previous state's.
    signed = timeline.withColumn("_sig", F.struct(*tracked))
    signed = signed.withColumn("_prev_sig", F.lag("_sig").over(w)) \
                   .withColumn("_first", F.row_number().over(w) == 1)
    versions = signed.where(F.col("_first") | ~F.col("_sig").eqNullSafe(F.col("_prev_sig"))) \
                     .drop("_sig", "_prev_sig", "_first")
    versions = versions.withColumn("effective_to", F.lead("effective_from").over(w))
    versions = versions.withColumn("is_current", F.col("effective_to").isNull())

    kept = versions.where(F.col(sk_col).isNotNull())
    new = versions.where(F.col(sk_col).isNull()).drop(sk_col)
    if first_build:
        new = assign_surrogate_keys(new, [key, F.col("effective_from").asc_nulls_first()],
                                    sk_col, 1)
    else:
        # Next free key, as a one-row broadcast, so the plan stays lazy.
        nxt = dim.agg((F.coalesce(F.max(sk_col), F.lit(0)) + 1).alias("_sk_start"))
        new = assign_surrogate_keys(new.crossJoin(F.broadcast(nxt)),
                                    [key, F.col("effective_from").asc_nulls_first()],
                                    sk_col, F.col("_sk_start")).drop("_sk_start")
    ordered = [sk_col, *columns, "effective_from", "effective_to", "is_current"]
    if first_build:
        return new.select(*ordered)
    return closed.select(*ordered).unionByName(kept.select(*ordered)) \
                 .unionByName(new.select(*ordered))


def scd2_customer(customers: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Customer history from bronze extracts; each (id, updated_at) is a state."""
    return scd2_merge(dim, customers, "customer_id", CUSTOMER_TRACKED, CUSTOMER_DIM_COLUMNS,
                      "updated_at", "customer_sk")


def scd2_account(accounts: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Account history on status, balance, rate and overdraft protection."""
    return scd2_merge(dim, accounts, "account_id", ACCOUNT_TRACKED, ACCOUNT_DIM_COLUMNS,
                      "updated_at", "account_sk")


def scd2_customer_from_changes(changes: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Customer history from a change feed: one version per changing commit."""
    images = (changes.where(F.col("_change_type").isin("insert", "update_postimage"))
                     .dropDuplicates(["_change_type", "_commit_version", "customer_id"]))
    # The latest image of a key within one commit is the state of that commit.
    images = images.withColumn("_rank", F.when(F.col("_change_type") == "insert", 0).otherwise(1))
    latest = (images.groupBy("customer_id", "_commit_version")
                    .agg(F.max_by(F.struct(*CUSTOMER_DIM_COLUMNS[1:], "_commit_timestamp"),
                                  F.col("_rank")).alias("s"))
                    .select("customer_id", "s.*"))
    return scd2_merge(dim, latest, "customer_id", CUSTOMER_TRACKED, CUSTOMER_DIM_COLUMNS,
                      "_commit_timestamp", "customer_sk")


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))


def as_of_rows(dim: DataFrame, t) -> DataFrame:
    """The versions valid at instant ``t`` (half-open validity)."""
    from ledgerlake.functions.rules import ts_lit
    at = ts_lit(t)
    return dim.where((F.col("effective_from") <= at)
                     & (F.col("effective_to").isNull() | (F.col("effective_to") > at)))


def scd2_as_of_join(txns: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach the customer version valid at each transaction's time.

    An equi-join on customer_id with a range residual; at most one version
    matches.  A hot customer's partition is split by adaptive skew-join
    handling, and the version side is small per key.
    """
    v = dim.select(F.col("customer_id").alias("_v_id"), "customer_sk", "customer_segment",
                   "credit_score", F.col("effective_from").alias("version_effective_from"),
                   F.col("effective_to").alias("_v_to"))
    t = txns.select("transaction_id", "customer_id", "transaction_date")
    cond = ((t.customer_id == v._v_id)
            & (v.version_effective_from <= t.transaction_date)
            & (v._v_to.isNull() | (v._v_to > t.transaction_date)))
    return t.join(v, cond, "left").select(
        "transaction_id", "customer_id", "transaction_date", "customer_sk", "customer_segment",
        "credit_score", "version_effective_from")


def scd2_version_stats(dim: DataFrame) -> DataFrame:
    per_key = dim.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_current")).alias("cur"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("total_records"),
        F.sum("cur").cast("bigint").alias("current_records"),
        (F.sum("n") - F.sum("cur")).cast("bigint").alias("historical_records"),
        F.count_if(F.col("n") > 1).alias("customers_with_history"),
        F.count(F.lit(1)).alias("distinct_customers"))


def apply_changes_batch(changes: DataFrame, state: DataFrame | None = None,
                        keep_deleted: bool = False) -> DataFrame:
    """Current-state table from a change feed: last write per key wins.

    ``state`` is the table so far (with ``last_commit_version``); the batch
    wins for keys whose highest version in it is newer.  A delete removes
    the key.  Replays and out-of-order arrival give the same result, also
    over several batches if deleted keys are kept: these then stay as rows
    with ``is_deleted``, a version and no other values.
    """
    from ledgerlake.sources.schemas import column_names
    cols = column_names("customers")
    rows = changes.where(F.col("_change_type").isin("insert", "update_postimage", "delete"))
    # Within one version a delete outranks an image.
    rank = F.when(F.col("_change_type") == "delete", 2).otherwise(1)
    packed = F.struct(F.col("_commit_version").alias("v"), rank.alias("r"),
                      F.col("_change_type").alias("t"), F.struct(*cols).alias("img"))
    latest = rows.groupBy("customer_id").agg(F.max(packed).alias("m"))
    if state is not None:
        gone = F.col("is_deleted").cast("boolean") if "is_deleted" in state.columns else F.lit(False)
        prior = state.select("customer_id", F.struct(
            F.col("last_commit_version").alias("v"), F.when(gone, 2).otherwise(1).alias("r"),
            F.when(gone, "delete").otherwise("state").alias("t"),
            F.struct(*cols).alias("img")).alias("m"))
        latest = latest.unionByName(prior).groupBy("customer_id").agg(F.max("m").alias("m"))
    gone = F.col("m.t") == "delete"
    if not keep_deleted:
        return latest.where(~gone).select("m.img.*", F.col("m.v").alias("last_commit_version"))
    image = [F.col("customer_id") if c == "customer_id" else F.when(~gone, F.col(f"m.img.{c}"))
             .alias(c) for c in cols]
    return latest.select(*image, F.col("m.v").alias("last_commit_version"),
                         gone.alias("is_deleted"))


def snapshot_changes(old: DataFrame, new: DataFrame, key: str, version: int = 1,
                     as_of=None) -> DataFrame:
    """Change feed between two snapshots (one row per key in each).

    Keys only in ``new`` give an insert, only in ``old`` a delete; keys in
    both whose images differ null-safely give an update pre- and post-image.
    """
    from ledgerlake.functions.rules import ts_lit
    cols = old.columns
    o = old.select(F.col(key).alias("_k"), F.struct(*cols).alias("_old"))
    n = new.select(F.col(key).alias("_k"), F.struct(*cols).alias("_new"))
    j = o.join(n, "_k", "full_outer")

    def entry(kind, image):
        return F.struct(F.lit(kind).alias("t"), image.alias("img"))

    events = F.when(
        F.col("_old").isNull(), F.array(entry("insert", F.col("_new")))
    ).when(
        F.col("_new").isNull(), F.array(entry("delete", F.col("_old")))
    ).when(
        ~F.col("_old").eqNullSafe(F.col("_new")),
        F.array(entry("update_preimage", F.col("_old")), entry("update_postimage", F.col("_new")))
    )
    out = j.select(F.explode(events).alias("e"))
    return out.select("e.img.*", F.col("e.t").alias("_change_type"),
                      F.lit(version).cast("bigint").alias("_commit_version"),
                      ts_lit(as_of).alias("_commit_timestamp"))
