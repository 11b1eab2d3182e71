"""Upserts into the fact table, and versioned history.

A merge is one full outer join of the target with the (key-unique) source:
matched target rows take the source's values, unmatched source rows are
inserted and every other target row is kept.  Source keys are made unique
first by ``latest_per_key``, a partial aggregate, so a hot key cannot skew
the join.  Whether the source side is broadcast is left to adaptive
execution, which checks its size at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import MONTH_FIRST, product_category
from basketry.operators.cleaning import latest_per_key, split_load_rows
from basketry.schemas import FACT_COLUMNS

# Values a winning source row carries into the fact table.
_VALUE_COLUMNS = ["product_id", "purchase_day", "quantity", "product_price", "total_price", "rating", "review"]


def _match_condition(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(source[f"_s_{k}"]) if k in null_safe else target[k] == source[f"_s_{k}"]
        cond = c if cond is None else cond & c
    return cond


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    columns: Sequence[str] = tuple(FACT_COLUMNS),
    null_safe: Sequence[str] = (),
    check_unique: bool = False,
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``.

    ``source`` must hold at most one row per key; ``check_unique=True``
    verifies that first (one aggregate over the source) and raises on a
    repeated key.  Keys in ``null_safe``
    match NULL to NULL; other NULL keys never match (so such target rows are
    kept and such source rows inserted).  Repeated target keys stay repeated,
    each taking the source's values.
    """
    if check_unique:
        repeated = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise ValueError(f"merge source repeats key {tuple(repeated[0])[:-1]}")
    src = source.select(*[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_s_hit"))
    tgt = target.select(*columns, F.lit(True).alias("_t_hit"))
    joined = tgt.join(src, _match_condition(tgt, src, keys, null_safe), "full_outer")
    hit = F.col("_s_hit").isNotNull()
    return joined.select(*[F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in columns])


def merge_outcomes(target: DataFrame, source: DataFrame, keys: Sequence[str] = ("customer_id",),
                   null_safe: Sequence[str] = ()) -> DataFrame:
    """One row per merge outcome row with ``outcome`` in updated / inserted /
    kept: what ``merge_upsert`` would do, without writing."""
    src = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.lit(True).alias("_s_hit"))
    tgt = target.select(*keys, F.lit(True).alias("_t_hit"))
    joined = tgt.join(src, _match_condition(tgt, src, keys, null_safe), "full_outer")
    outcome = (
        F.when(F.col("_t_hit").isNotNull() & F.col("_s_hit").isNotNull(), F.lit("updated"))
        .when(F.col("_t_hit").isNotNull(), F.lit("kept"))
        .otherwise(F.lit("inserted"))
    )
    return joined.select(outcome.alias("outcome"))


# Which of a customer's stored rows stays: the greatest by these columns, in this order.
KEEP_ORDER = (
    "updated_at",
    "purchase_date",
    "product_id",
    "quantity",
    "product_price",
    "total_price",
    "rating",
    "review",
    "product_category",
)


def split_repeated_keys(
    facts: DataFrame, key: str = "customer_id", order: Sequence[str] = KEEP_ORDER
) -> tuple[DataFrame, DataFrame]:
    """``facts`` as (kept, surplus): one row per non-NULL ``key`` is kept, and every row
    without a key.

    The row with the greatest ``order`` stays, NULL being lowest and text comparing by
    code point; of identical rows one stays.  ``order`` must name all other columns.
    Both parts together are exactly the rows before, repeats included.  Each is made
    by aggregates that are combined before the shuffle, so a key with very many rows
    does not gather in one task.
    """
    keyed = facts.where(F.col(key).isNotNull())
    best = keyed.groupBy(key).agg(F.max(F.struct(*order)).alias("best")).select(key, "best.*").select(*facts.columns)
    return best.unionByName(facts.where(F.col(key).isNull())), keyed.exceptAll(best)


def winning_rows(
    lines: DataFrame,
    as_of,
    keys: Sequence[str] = ("customer_id",),
    order: Sequence[str] = ("source_file", "line_no"),
    layout: str = MONTH_FIRST,
) -> tuple[DataFrame, DataFrame]:
    """The load's source rows in fact-table shape, and the quarantine.

    Rules: rows without a product id are dropped; rows without a customer id
    or with unreadable date text are quarantined; per key the row with the
    greatest ``order`` wins.  Winners get their category and
    ``updated_at = as_of``.
    """
    accepted, quarantined = split_load_rows(lines, layout)
    key_cols = ["purchase_day" if k == "purchase_date" else k for k in keys]
    values = [c for c in _VALUE_COLUMNS if c not in key_cols]
    won = latest_per_key(accepted, key_cols, order, values)
    facts = won.select(
        F.col("customer_id"),
        F.col("product_id"),
        F.col("purchase_day").alias("purchase_date"),
        "quantity",
        F.col("product_price").cast("decimal(38,2)").alias("product_price"),
        F.col("total_price").cast("decimal(38,2)").alias("total_price"),
        F.col("rating").cast("decimal(38,2)").alias("rating"),
        "review",
        product_category("product_id").alias("product_category"),
        F.lit(as_of).cast("timestamp").alias("updated_at"),
    )
    return facts, quarantined


def purchase_history_scd2(lines: DataFrame, layout: str = MONTH_FIRST) -> DataFrame:
    """Every version of each customer's latest purchase across landing days.

    Per landing day the winning row per customer is chosen as in the daily
    load.  Walking the days in order, a winner opens a new version unless its
    values equal the customer's open version (NULLs equal).  ``valid_to`` is
    the next version's ``valid_from``; the open version has NULL and
    ``is_current``.  The window per customer holds at most one row per
    landing day, so it is bounded by the calendar.
    """
    accepted, _ = split_load_rows(lines, layout)
    daily = latest_per_key(accepted, ["customer_id", "run_date"], ["source_file", "line_no"], _VALUE_COLUMNS)
    versions = daily.select(
        "customer_id",
        F.col("run_date").alias("valid_from"),
        "product_id",
        F.col("purchase_day").alias("purchase_date"),
        "quantity",
        F.col("product_price").cast("decimal(38,2)").alias("product_price"),
        F.col("total_price").cast("decimal(38,2)").alias("total_price"),
        F.col("rating").cast("decimal(38,2)").alias("rating"),
        "review",
    )
    tracked = ["product_id", "purchase_date", "quantity", "product_price", "total_price", "rating", "review"]
    by_day = Window.partitionBy("customer_id").orderBy("valid_from")
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(by_day))
        same = eq if same is None else same & eq
    first = F.lag("valid_from").over(by_day).isNull()
    opened = versions.withColumn("_opens", first | ~same).where(F.col("_opens")).drop("_opens")
    return opened.select(
        "customer_id",
        "valid_from",
        *tracked,
        product_category("product_id").alias("product_category"),
        F.lead("valid_from").over(by_day).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def daily_load_history(lines: DataFrame, facts: DataFrame, layout: str = MONTH_FIRST) -> DataFrame:
    """What loading every landing day in ascending order would do, per day:
    lines dropped and quarantined, winners, fact rows updated, keys
    inserted, rows kept and the table's row count afterwards.

    Computed in closed form instead of by running the loads: a customer's
    rows before day d are its stored rows when it had any, otherwise one
    row once an earlier day inserted it.  So per (customer, day with a
    winner) only the customer's first winning day and its stored row count
    matter -- a window per customer over its winning days (bounded by the
    calendar) and one join with the stored counts.  Only the running total
    of inserts is a window over days.
    """
    accepted, rejected = split_load_rows(lines, layout)
    keys = accepted.select("customer_id", "run_date").distinct()
    stored = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stored_rows")
    )
    first_day = F.min("run_date").over(Window.partitionBy("customer_id"))
    per_key = keys.join(stored, "customer_id", "left").select(
        "run_date",
        F.col("stored_rows"),
        (F.col("run_date") == first_day).alias("first_win"),
    )
    rows_before = F.coalesce(F.col("stored_rows"), F.when(F.col("first_win"), F.lit(0)).otherwise(F.lit(1)))
    merges = per_key.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("winners"),
        F.sum(rows_before).cast("bigint").alias("updated"),
        F.count_if(F.col("stored_rows").isNull() & F.col("first_win")).alias("inserted"),
    )
    line_counts = lines.groupBy("run_date").agg(F.count_if(F.col("product_id").isNull()).alias("dropped"))
    rejected_counts = rejected.groupBy("run_date").agg(F.count(F.lit(1)).alias("quarantined"))
    days = (
        line_counts.join(rejected_counts, "run_date", "left")
        .join(merges, "run_date", "left")
        .select(
            "run_date",
            "dropped",
            F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
            F.coalesce("winners", F.lit(0)).alias("winners"),
            F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
            F.coalesce("inserted", F.lit(0)).alias("inserted"),
        )
    )
    start_rows = facts.agg(F.count(F.lit(1))).scalar()
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = start_rows + F.sum("inserted").over(upto)
    return days.select(
        "run_date",
        "dropped",
        "quarantined",
        "winners",
        "updated",
        "inserted",
        (after - F.col("inserted") - F.col("updated")).cast("bigint").alias("kept"),
        after.cast("bigint").alias("rows_after"),
    )


def latest_loads(lines: DataFrame, layout: str = MONTH_FIRST) -> DataFrame:
    """Per customer what the latest load that had a line of theirs left in the fact table,
    every landing day loaded at midnight UTC after it.  Also has ``run_date``."""
    accepted, _ = split_load_rows(lines, layout)
    order = ["run_date", "source_file", "line_no"]
    won = latest_per_key(accepted, ["customer_id"], order, [*_VALUE_COLUMNS, "run_date"])
    return won.select(
        "customer_id",
        "product_id",
        F.col("purchase_day").alias("purchase_date"),
        "quantity",
        *[F.col(c).cast("decimal(38,2)").alias(c) for c in ("product_price", "total_price", "rating")],
        "review",
        product_category("product_id").alias("product_category"),
        F.timestamp_seconds((F.unix_date("run_date").cast("long") + 1) * 86_400).alias("updated_at"),
        "run_date",
    )


def withdraw_day(facts: DataFrame, lines: DataFrame, first_facts: DataFrame, day) -> DataFrame:
    """The fact table as if nothing had landed on ``day``.

    ``facts`` is the table after the loads of ``lines``, ``first_facts`` the one before
    them.  Only customers whose latest load was that of ``day`` change.  They get back
    the row of their latest other load, or the rows they had before all loads.
    """
    accepted, _ = split_load_rows(lines)
    other_day = F.when(F.col("run_date") != F.lit(day), F.col("run_date"))
    days = accepted.groupBy("customer_id").agg(F.max("run_date").alias("latest"), F.max(other_day).alias("run_date"))
    # One short row per customer of the day.  Tasks look these up, so that the long rows on
    # the other side of a join need no sorting.
    changed = days.where(F.col("latest") == F.lit(day)).drop("latest").hint("shuffle_hash")
    earlier = latest_loads(lines.join(changed, ["customer_id", "run_date"], "left_semi"))
    lost = changed.where(F.col("run_date").isNull()).select("customer_id").hint("shuffle_hash")
    # Rows that a customer has several times stay as many.
    restored = merge_upsert(facts.join(lost, "customer_id", "left_anti"), earlier)
    first = first_facts.join(lost, "customer_id", "left_semi")
    return restored.unionByName(first.select(*FACT_COLUMNS))
