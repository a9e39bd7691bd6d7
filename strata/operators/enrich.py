"""Enrichment: labels, balance deltas, dimension joins and the gold projection.

Join strategy
-------------
* The country dimension is a fixed list (a few hundred rows). It is
  broadcast only after its row count has been checked against
  ``max_broadcast_rows``; above that bound the join is left to the planner
  (sort-merge with adaptive skew handling).
* The customer dimension grows with the data, so it is never forced into a
  broadcast. One customer may hold a large share of all transactions, so the
  fact side is split: keys whose row count exceeds ``hot_key_fraction`` of the
  fact rows (at most ``1 / hot_key_fraction`` keys, a proven bound) are joined
  against a broadcast of just their dimension rows, and all other keys take an
  ordinary shuffle join. No key is ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import fraud_flag_column

REPORT_COLUMNS = ("is_fraud", "report_date", "reporter", "case_ref")

# Country attributes attached to each fact row, per role, as (source, target
# name). The destination role uses the same pattern with "Dest".
_ROLE_ATTRIBUTES = (
    ("alpha3_code", "country{role}"),
    ("country", "country{role}_name"),
    ("long_avg", "countryLong{role}_long"),
    ("lat_avg", "countryLat{role}_lat"),
)


def balance_deltas(df: DataFrame) -> DataFrame:
    """Append ``diffOrig`` and ``diffDest``: each balance after minus before."""
    return df.withColumns({
        "diffOrig": F.col("newBalanceOrig") - F.col("oldBalanceOrig"),
        "diffDest": F.col("newBalanceDest") - F.col("oldBalanceDest"),
    })


def fraud_flag(df: DataFrame, column: str = "is_fraud") -> DataFrame:
    """Replace the numeric fraud indicator by a boolean that is never NULL."""
    return df.withColumn(column, fraud_flag_column(F.col(column), df.schema[column].dataType))


def label_transactions(transactions: DataFrame, reports: DataFrame, key: str = "id") -> DataFrame:
    """Left join of transactions to report rows on ``key``; the key appears once, first.

    Works with a streaming left side and a static right side (the report
    snapshot is re-read for every micro-batch).
    """
    return transactions.join(reports, on=key, how="left")


def role_columns(countries: DataFrame, role: str) -> DataFrame:
    """The country dimension renamed for one role (``Orig`` or ``Dest``)."""
    return countries.select(*[F.col(src).alias(tgt.format(role=role)) for src, tgt in _ROLE_ATTRIBUTES])


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint on ``df`` only if it holds at most ``max_rows`` rows.

    The count runs on the (small, already cleaned) dimension, not on the fact.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join_countries(facts: DataFrame, countries: DataFrame, max_broadcast_rows: int = 100_000,
                   how: str = "inner") -> DataFrame:
    """Attach origin and destination country attributes by exact code equality.

    A code held by two dimension rows doubles the fact row, as an equi-join does.
    """
    dim = bounded_broadcast(countries.select(*[c for c, _ in _ROLE_ATTRIBUTES]), max_broadcast_rows)
    orig = role_columns(dim, "Orig")
    dest = role_columns(dim, "Dest")
    o = orig.withColumnRenamed("countryOrig", "_o_code")
    d = dest.withColumnRenamed("countryDest", "_d_code")
    out = facts.join(o, facts["countryOrig"] == o["_o_code"], how)
    out = out.join(d, out["countryDest"] == d["_d_code"], how)
    return out


def hot_keys(facts: DataFrame, key: str, fraction: float) -> list:
    """Keys holding more than ``fraction`` of the fact rows, at most ``1 / fraction`` of them.

    Reads only the key column, and partial counts keep the shuffle small.
    """
    threshold = max(1, int(facts.count() * fraction))
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).count()
    return [row[0] for row in counts.where(F.col("count") > threshold).select(key).collect()]


def skew_split_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                    how: str = "inner", hot_key_fraction: float | None = 0.01, pieces: int = 64,
                    hot: Sequence | None = None, spread_by: Sequence[str] = ()) -> DataFrame:
    """Equi-join that spreads heavily repeated fact keys over ``pieces`` tasks.

    Rows of a hot key get a piece number by a hash of the row, and only that key's dimension rows are repeated for
    every piece. Facts are scanned once. With ``hot_key_fraction=None`` this is a plain join left to the planner.
    ``hot`` names the hot keys where they are known, so that costly facts need not be counted first; ``spread_by``
    limits the hash to columns that tell rows apart, so that all others can still be pruned.
    """
    if hot is None:
        hot = [] if hot_key_fraction is None else hot_keys(facts, fact_key, hot_key_fraction)
    if not hot:
        return facts.join(dim, facts[fact_key] == dim[dim_key], how)
    row = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in spread_by or facts.columns)), F.lit(pieces)).cast("int")
    left = facts.withColumn("_piece", F.when(F.col(fact_key).isin(hot), row).otherwise(0))
    last = F.when(F.col(dim_key).isin(hot), pieces - 1).otherwise(0)
    right = dim.withColumn("_of_piece", F.explode(F.sequence(F.lit(0), last)))
    return left.join(right, (left[fact_key] == right[dim_key]) & (left["_piece"] == right["_of_piece"]), how) \
        .drop("_piece", "_of_piece")


def check_shared_columns(left: DataFrame, right: DataFrame, allowed: Sequence[str] = ("id",)) -> None:
    """Fail clearly if two frames share a column name other than ``allowed``."""
    shared = (set(left.columns) & set(right.columns)) - set(allowed)
    if shared:
        raise ValueError(
            "transactions and customers share column name(s) "
            f"{sorted(shared)}; rename them before building gold"
        )


def gold_transactions(silver_transactions: DataFrame, customers: DataFrame, countries: DataFrame,
                      max_broadcast_rows: int = 100_000,
                      hot_key_fraction: float | None = 0.01, hot_customers: Sequence | None = None) -> DataFrame:
    """The denormalised gold projection.

    Columns: the silver transaction columns except ``countryOrig``,
    ``countryDest`` and ``is_fraud``; the customer columns except ``id``;
    ``is_fraud`` as a never-NULL boolean; then the origin and destination
    country attributes. Unknown countries or customers drop the row. ``hot_customers`` are counted if not given.
    """
    check_shared_columns(silver_transactions, customers)
    t_cols = [c for c in silver_transactions.columns if c not in ("countryOrig", "countryDest", "is_fraud")]
    c_cols = [c for c in customers.columns if c != "id"]
    cust = customers.withColumnRenamed("id", "_c_id")
    joined = skew_split_join(silver_transactions, cust, "customer_id", "_c_id", "inner", hot_key_fraction,
                             hot=hot_customers, spread_by=["id"])
    joined = join_countries(joined, countries, max_broadcast_rows)
    flag = fraud_flag_column(F.col("is_fraud"), silver_transactions.schema["is_fraud"].dataType)
    roles = [tgt.format(role=r) for r in ("Orig", "Dest") for _, tgt in _ROLE_ATTRIBUTES]
    return joined.select(*t_cols, *c_cols, flag.alias("is_fraud"), *roles)
