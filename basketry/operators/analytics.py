"""Customer, category and price analytics over landed purchases.

Inputs are the rows of ``cleaning.valid_purchases``: eight raw columns plus
``purchase_day`` and ``product_category``.  Every per-customer step first
reduces to at most one row per (customer, day) or (customer, category), so
one account sending a third of all lines still yields a bounded group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import NEGATIVE_WORD, POSITIVE_WORD, mentions
from basketry.operators.cleaning import landed_purchases
from basketry.operators.ranking import ntile_of_rank, rank_rows

MONTH_TEXT = "yyyy-MM"


def _month_index(day) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def review_sentiment_by_day(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("product_category", F.col("purchase_day").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("review").alias("reviews"),
        F.count_if(mentions("review", POSITIVE_WORD)).alias("positive"),
        F.count_if(mentions("review", NEGATIVE_WORD)).alias("negative"),
    )


def category_revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Revenue and purchases per (category, month), per category (month
    NULL) and overall (both NULL), via ROLLUP."""
    return (
        purchases.withColumn("purchase_month", F.date_format("purchase_day", MONTH_TEXT))
        .rollup("product_category", "purchase_month")
        .agg(
            F.sum("total_price").cast("decimal(38,2)").alias("revenue"),
            F.count(F.lit(1)).alias("purchases"),
        )
    )


def category_monthly_revenue_share(purchases: DataFrame) -> DataFrame:
    """Each category's share of its month's revenue."""
    monthly = purchases.groupBy(
        F.date_format("purchase_day", MONTH_TEXT).alias("purchase_month"), "product_category"
    ).agg(F.sum("total_price").cast("decimal(38,2)").alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("purchase_month"))
    share = F.when(month_total.isNull() | (month_total == 0), F.lit(None).cast("double")).otherwise(
        F.col("revenue").cast("double") / month_total.cast("double")
    )
    return monthly.select("purchase_month", "product_category", "revenue", share.alias("share"))


def daily_category_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue per (category, day) with NULL prices counted as 0."""
    return purchases.groupBy("product_category", F.col("purchase_day").alias("purchase_date")).agg(
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )


def category_running_revenue(purchases: DataFrame) -> DataFrame:
    """Daily revenue and its running total per category.  The window runs
    over the per-day table, bounded by the calendar, not by the data."""
    daily = daily_category_revenue(purchases)
    upto = Window.partitionBy("product_category").orderBy("purchase_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_revenue", F.sum("revenue").over(upto).cast("decimal(38,2)"))


def late_revenue_estimate(
    lines: DataFrame, last_day: dt.date, first_day: dt.date, settled_after: int = 180, recent_days: int = 60
) -> DataFrame:
    """Expected final revenue of recent purchase days, of which part is still to land.

    How complete a day's revenue is at an age comes from days that are settled: the
    share that had landed by then of all that landed within ``settled_after`` days.
    ``first_day`` and ``last_day`` are the first and last landing day of ``lines``.
    """
    # One row for each category, purchase day and lag carries all that follows.
    lag = F.datediff("landed", "purchase_day").alias("lag")
    daily = landed_purchases(lines).groupBy("product_category", "purchase_day", lag).agg(
        F.sum(F.coalesce("total_price", F.lit(0))).cast("decimal(38,2)").alias("revenue")
    )
    daily = daily.withColumn("age", F.datediff(F.lit(last_day), "purchase_day")).checkpoint()

    settled = daily.where((F.col("age") >= settled_after) & (F.col("purchase_day") >= F.lit(first_day)))
    by_lag = settled.where(F.col("lag") <= settled_after).groupBy("lag").agg(F.sum("revenue").alias("revenue"))
    ages = F.explode(F.sequence(F.lit(1), F.lit(recent_days))).alias("age")
    on_time = F.when(F.col("lag") <= F.col("age"), F.col("revenue")).otherwise(F.lit(0))
    complete = by_lag.select("lag", "revenue", ages).groupBy("age").agg(
        F.sum(on_time).cast("double").alias("landed"), F.sum("revenue").cast("double").alias("whole")
    )
    complete = complete.select("age", F.when(F.col("whole") != 0, F.col("landed") / F.col("whole")).alias("completeness"))

    recent = daily.where(F.col("age").between(1, recent_days)).groupBy("product_category", "purchase_day", "age").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    expected = F.when(F.col("completeness") > 0, F.col("revenue").cast("double") / F.col("completeness"))
    return recent.join(F.broadcast(complete), "age", "left").select(
        "product_category",
        F.col("purchase_day").alias("purchase_date"),
        "revenue",
        "completeness",
        expected.alias("expected_revenue"),
    )


def revenue_anomaly_days(purchases: DataFrame, baseline_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Category days whose revenue exceeds the mean plus ``sigmas`` sample
    standard deviations of the preceding ``baseline_days`` calendar days.

    Days without purchases count as 0, so each category's calendar (first to
    last purchase day) is filled in before the sliding window; the filled
    table has one row per category and calendar day.
    """
    daily = daily_category_revenue(purchases)
    spans = daily.groupBy("product_category").agg(
        F.min("purchase_date").alias("first_day"), F.max("purchase_date").alias("last_day")
    )
    calendar = spans.select(
        "product_category",
        "first_day",
        F.explode(F.sequence("first_day", "last_day")).alias("purchase_date"),
    )
    filled = calendar.join(daily, ["product_category", "purchase_date"], "left").select(
        "product_category",
        "purchase_date",
        "first_day",
        F.col("revenue").isNotNull().alias("has_purchases"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )
    before = Window.partitionBy("product_category").orderBy("purchase_date").rowsBetween(-baseline_days, -1)
    scored = filled.select(
        "product_category",
        "purchase_date",
        "revenue",
        "has_purchases",
        (F.datediff("purchase_date", "first_day") >= baseline_days).alias("has_baseline"),
        F.avg("revenue").over(before).alias("baseline_mean"),
        F.stddev_samp("revenue").over(before).alias("baseline_stddev"),
    )
    return scored.where(
        F.col("has_purchases")
        & F.col("has_baseline")
        & (F.col("revenue") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_stddev"))
    ).select("product_category", "purchase_date", "revenue", "baseline_mean", "baseline_stddev")


def customer_lifetime_summary(purchases: DataFrame) -> DataFrame:
    """Per customer: purchases, spend, first and last day, categories."""
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("total_price").cast("decimal(38,2)").alias("total_spend"),
            F.min("purchase_day").alias("first_purchase"),
            F.max("purchase_day").alias("last_purchase"),
            F.countDistinct("product_category").alias("categories"),
        )
    )


def repeat_buyer_rate(purchases: DataFrame) -> DataFrame:
    """Per category: buyers, buyers on two or more distinct days, and the
    rate.  Two distinct days means first day != last day, so the per-buyer
    step is a plain min/max aggregate."""
    per_buyer = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("product_category", "customer_id")
        .agg((F.min("purchase_day") != F.max("purchase_day")).alias("repeat"))
    )
    return per_buyer.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if("repeat").alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers").cast("double") / F.col("buyers").cast("double"))


def first_purchase_cohorts(purchases: DataFrame) -> DataFrame:
    """Distinct customers per (first-purchase month, months since then)."""
    active = (
        purchases.where(F.col("customer_id").isNotNull())
        .select("customer_id", _month_index(F.col("purchase_day")).alias("month_idx"))
        .distinct()
    )
    first = F.min("month_idx").over(Window.partitionBy("customer_id"))
    tagged = active.select("customer_id", "month_idx", first.alias("cohort_idx"))
    cohort_month = F.format_string(
        "%04d-%02d", F.call_function("div", F.col("cohort_idx"), F.lit(12)), F.pmod("cohort_idx", F.lit(12)) + 1
    )
    return tagged.groupBy(
        cohort_month.alias("cohort_month"), (F.col("month_idx") - F.col("cohort_idx")).cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"))


def purchase_streaks(purchases: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Maximal runs of a customer's purchase days with gaps of at most
    ``max_gap_days``; one row per run with its days and purchases."""
    per_day = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "purchase_day")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    by_day = Window.partitionBy("customer_id").orderBy("purchase_day")
    gap = F.datediff("purchase_day", F.lag("purchase_day").over(by_day))
    flagged = per_day.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    numbered = flagged.withColumn(
        "_streak", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("customer_id", "_streak").agg(
        F.min("purchase_day").alias("streak_start"),
        F.max("purchase_day").alias("streak_end"),
        F.count(F.lit(1)).alias("days"),
        F.sum("purchases").cast("bigint").alias("purchases"),
    ).drop("_streak")


def price_changes_per_product(purchases: DataFrame) -> DataFrame:
    """Days on which a product's lowest unit price differs from its previous
    priced day, with the percentage change."""
    daily = (
        purchases.where(F.col("product_price").isNotNull())
        .groupBy("product_id", F.col("purchase_day").alias("purchase_date"))
        .agg(F.min("product_price").cast("decimal(38,2)").alias("price"))
    )
    w = Window.partitionBy("product_id").orderBy("purchase_date")
    with_prev = daily.select(
        "product_id",
        "purchase_date",
        F.lag("purchase_date").over(w).alias("previous_date"),
        F.lag("price").over(w).alias("previous_price"),
        "price",
    )
    change = F.when(F.col("previous_price") == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("price") - F.col("previous_price")).cast("double") / F.col("previous_price").cast("double")
    )
    return with_prev.where(F.col("previous_date").isNotNull() & (F.col("price") != F.col("previous_price"))).select(
        "product_id", "purchase_date", "previous_date", "previous_price", "price", change.alias("change_pct")
    )


def category_affinity_pairs(purchases: DataFrame) -> DataFrame:
    """Customers who bought from both categories of each pair, and the
    Jaccard index of the two buyer sets.

    Pairs come from each customer's own category set (at most the number of
    categories, so bounded), not from a join of customers with each other.
    """
    per_customer = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("product_category")).alias("cats"))
    )
    pairs = per_customer.select(
        F.explode(
            F.flatten(
                F.transform(
                    "cats",
                    lambda a, i: F.transform(
                        F.slice("cats", i + 2, F.greatest(F.size("cats") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.category_a", "p.category_b")
    both = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("both_buyers"))
    buyers = per_customer.select(F.explode("cats").alias("product_category")).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("buyers")
    )
    a = buyers.select(F.col("product_category").alias("category_a"), F.col("buyers").alias("buyers_a"))
    b = buyers.select(F.col("product_category").alias("category_b"), F.col("buyers").alias("buyers_b"))
    joined = both.join(F.broadcast(a), "category_a").join(F.broadcast(b), "category_b")
    jaccard = F.col("both_buyers").cast("double") / (F.col("buyers_a") + F.col("buyers_b") - F.col("both_buyers")).cast("double")
    return joined.select("category_a", "category_b", "both_buyers", jaccard.alias("jaccard"))


def _quintile(customers: DataFrame, measure: str, total: Column) -> Column:
    """Which fifth of the ``total`` customers, by ``measure`` and then customer id, a
    customer is in: 1 (lowest) to 5.

    Only these two columns are ranked.  The first customer of each fifth then tells for
    any other where they stand, so the scores need no join.
    """
    order = [F.col(measure).asc(), F.col("customer_id").asc()]
    ranked = rank_rows(customers.select(measure, "customer_id"), order, rank_col="_rank", ties=False)
    rank = F.col("_rank")
    opens = (rank > 1) & (ntile_of_rank(rank, total, 5) > ntile_of_rank(rank - 1, total, 5))
    fifth = F.lit(1)
    for first in ranked.where(opens).collect():
        value = F.lit(first[measure])
        reached = (F.col(measure) > value) | (
            (F.col(measure) == value) & (F.col("customer_id") >= F.lit(first["customer_id"]))
        )
        fifth += reached.cast("int")
    return fifth


def rfm_segments(purchases: DataFrame) -> DataFrame:
    """Recency, frequency and spend per customer, each scored 1-5 in
    quintiles (5 best).  Ranks are computed with ``rank_rows`` so no step
    gathers all customers into one task."""
    # One row per customer, read by three rankings: materialise it once.
    customers = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("purchase_day").alias("last_day"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        )
        .checkpoint(eager=True)
    )
    as_of = customers.agg(F.max("last_day")).scalar()
    total = F.lit(customers.count())
    return customers.select(
        "customer_id",
        F.datediff(as_of, F.col("last_day")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        _quintile(customers, "last_day", total).alias("r_score"),
        _quintile(customers, "frequency", total).alias("f_score"),
        _quintile(customers, "monetary", total).alias("m_score"),
    )


def basket_value_quantiles(purchases: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of total_price per category: the value
    at rank ceil(q * n) among the category's n non-NULL values.

    Values are ranked within their category by ``rank_rows`` (range
    partitioned, so a huge category is split across many tasks), and only
    the rows at the wanted ranks are kept.
    """
    values = purchases.where(F.col("total_price").isNotNull()).select("product_category", "total_price")
    ranked = rank_rows(values, [F.col("total_price").asc()], groups=["product_category"], rank_col="_rank")
    counts = values.groupBy("product_category").agg(F.count(F.lit(1)).alias("purchases"))
    names = [f"p{round(q * 100)}" for q in quantiles]
    targets = [
        F.ceil(F.col("purchases").cast("decimal(38,6)") * F.lit(q).cast("decimal(38,6)")).alias(n)
        for q, n in zip(quantiles, names)
    ]
    wanted = counts.select("product_category", *targets)
    picked = ranked.join(F.broadcast(wanted), "product_category").where(
        F.col("_rank").isin(*[F.col(n) for n in names])
    )
    chosen = picked.groupBy("product_category").agg(
        *[F.max(F.when(F.col("_rank") == F.col(n), F.col("total_price"))).cast("decimal(38,2)").alias(n) for n in names]
    )
    return counts.join(chosen, "product_category", "left").select("product_category", "purchases", *names)


def top_customers_by_spend(purchases: DataFrame, k: int = 100) -> DataFrame:
    spend = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("total_price").cast("decimal(38,2)").alias("total_spend"),
            F.count(F.lit(1)).alias("purchases"),
        )
    )
    return spend.orderBy(F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()).limit(k)


def rating_histogram_per_category(purchases: DataFrame) -> DataFrame:
    """Purchases per (category, whole stars), ratings rounded half up."""
    stars = F.round(F.col("rating"), 0).cast("bigint")
    return purchases.groupBy("product_category", stars.alias("stars")).agg(F.count(F.lit(1)).alias("purchases"))
