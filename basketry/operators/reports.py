"""Reports over the stored fact table: sales, review sentiment, ratings and
the top-k views.

Every report is one partial + final aggregate around a single shuffle.  The
top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as a
distributed ``TakeOrderedAndProject`` (no full sort).  Ties are broken by the
group key so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import (
    NEGATIVE_WORD,
    POSITIVE_WORD,
    half_up_ratio,
    mean_half_up_2dp,
    mentions,
    normalise_review,
    unscaled_cents,
)


def sales_per_product_date(facts: DataFrame) -> DataFrame:
    """Total sales per stored category and purchase day (NULL day is a group)."""
    return facts.groupBy("product_category", "purchase_date").agg(
        F.sum("total_price").cast("decimal(38,2)").alias("total_sales")
    )


def review_ratings(facts: DataFrame, positive: str = POSITIVE_WORD, negative: str = NEGATIVE_WORD) -> DataFrame:
    """Per stored category: orders (non-NULL product ids), reviews (non-NULL,
    empty included), and reviews mentioning the positive / negative word."""
    return facts.groupBy("product_category").agg(
        F.count("product_id").alias("total_orders"),
        F.count("review").alias("total_reviews"),
        F.count_if(mentions("review", positive)).alias("total_positive_reviews"),
        F.count_if(mentions("review", negative)).alias("total_negative_reviews"),
    )


def satisfactory_score(review_counts: DataFrame, min_orders: int = 4, k: int = 3) -> DataFrame:
    """Top ``k`` categories by the share of positive reviews among orders.

    Categories need at least ``min_orders`` orders.  The score is
    100 * positives / orders rounded half up to a whole number, in exact
    integer arithmetic.
    """
    scored = review_counts.where(F.col("total_orders") >= F.lit(min_orders)).select(
        "product_category",
        "total_orders",
        "total_reviews",
        half_up_ratio(F.col("total_positive_reviews") * 100, F.col("total_orders")).alias("satisfactory_score"),
    )
    return scored.orderBy(
        F.col("satisfactory_score").desc_nulls_last(),
        F.col("total_orders").desc_nulls_last(),
        F.col("product_category").asc_nulls_last(),
    ).limit(k)


def most_popular_categories(facts: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` stored categories by row count (purchases, not units)."""
    counts = facts.groupBy("product_category").agg(F.count(F.lit(1)).alias("total_orders"))
    return counts.orderBy(F.col("total_orders").desc(), F.col("product_category").asc_nulls_last()).limit(k)


def weekly_sales(facts: DataFrame, by_year: bool = False) -> DataFrame:
    """Purchases and revenue per ISO-8601 week of ``purchase_date``.

    Weeks are pooled across years unless ``by_year``; then ``week_year`` (the
    ISO week-based year) keeps them apart.  NULL dates form one NULL group.
    """
    keys = []
    if by_year:
        keys.append(F.expr("extract(YEAROFWEEK FROM purchase_date)").cast("bigint").alias("week_year"))
    keys.append(F.weekofyear("purchase_date").cast("bigint").alias("week_number"))
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum("total_price").cast("decimal(38,2)").alias("total_price"),
    )


def most_profitable_week(facts: DataFrame, k: int = 1, by_year: bool = False) -> DataFrame:
    """The ``k`` weeks with the highest revenue (NULL revenue last)."""
    weeks = weekly_sales(facts, by_year)
    order = [F.col("total_price").desc_nulls_last()]
    if by_year:
        order.append(F.col("week_year").asc_nulls_last())
    order.append(F.col("week_number").asc_nulls_last())
    return weeks.orderBy(*order).limit(k)


def rolling_avg_rating(facts: DataFrame) -> DataFrame:
    """Cumulative mean rating per category by purchase date, one row per fact.

    Rows of one day share a value (the SQL default RANGE frame); NULL dates
    rank after every date, so their value is the category's overall mean.

    A plain window would sort every fact inside at most eleven category
    tasks.  Instead the facts are reduced to one row per (category, day) --
    bounded by the calendar, not by the data -- the running sums are taken
    over that small table, and the result is joined back.  Means are exact,
    rounded half up to two places.
    """
    daily = facts.groupBy("product_category", "purchase_date").agg(
        F.sum(unscaled_cents("rating")).alias("cents"),
        F.count("rating").alias("n"),
    )
    running = Window.partitionBy("product_category").orderBy(F.col("purchase_date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = daily.select(
        F.col("product_category").alias("_cat"),
        F.col("purchase_date").alias("_day"),
        mean_half_up_2dp(F.sum("cents").over(running), F.sum("n").over(running)).alias("rolling_avg_rating"),
    )
    joined = facts.join(
        cumulative,
        F.col("product_category").eqNullSafe(F.col("_cat")) & F.col("purchase_date").eqNullSafe(F.col("_day")),
        "left",
    )
    return joined.select(
        "product_category",
        "purchase_date",
        F.col("rating").cast("decimal(38,2)").alias("rating"),
        "rolling_avg_rating",
    )


def sort_by_purchase_date(df: DataFrame, then: Sequence[str] = ()) -> DataFrame:
    """Global ascending order by purchase date, NULL dates last.

    The sort is range-partitioned: each task sorts a stretch of days, and tasks
    follow each other in date order.  Columns in ``then`` order the rows of a day and
    let a day with very many rows spread over several tasks.
    """
    return df.orderBy(F.col("purchase_date").asc_nulls_last(), *then)


def sales_changes(facts: DataFrame, winners: DataFrame, key: str = "customer_id") -> DataFrame:
    """How upserting ``winners`` changes orders and sales per stored category and day.

    The report is not rebuilt.  Rows that the upsert takes away count against their
    category and day, rows that it puts in count for theirs, and only groups where
    something remains are looked up in the stored facts.
    """
    groups = ["product_category", "purchase_date"]
    values = [*groups, "total_price"]
    new = winners.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in values])
    replaced = facts.select(key, *values).join(new, F.col(key) == F.col("_key"))
    # One pass over the replaced rows gives both what goes and what comes.
    moves = replaced.select(
        F.explode(
            F.array(
                F.struct(F.lit(-1).alias("orders"), *values),
                F.struct(F.lit(1).alias("orders"), *[F.col(f"_new_{c}").alias(c) for c in values]),
            )
        ).alias("row")
    ).select("row.*")
    inserted = winners.join(facts.select(key), key, "left_anti").select(F.lit(1).alias("orders"), *values)
    price = F.coalesce("total_price", F.lit(0))
    sums = [F.sum("orders").alias("_orders"), F.sum(price * F.col("orders")).cast("decimal(38,2)").alias("_sales")]
    changed = moves.unionByName(inserted).groupBy(*groups).agg(*sums).where("_orders <> 0 or _sales <> 0")
    changed = changed.withColumnsRenamed({c: f"_{c}" for c in groups})
    same = F.col("product_category").eqNullSafe(F.col("_product_category")) & F.col("purchase_date").eqNullSafe(
        F.col("_purchase_date")
    )
    before = facts.join(changed, same, "left_semi").groupBy(*groups).agg(
        F.count(F.lit(1)).alias("orders_before"), F.sum(price).cast("decimal(38,2)").alias("sales_before")
    )
    orders, sales = F.coalesce("orders_before", F.lit(0)), F.coalesce("sales_before", F.lit(0)).cast("decimal(38,2)")
    return changed.join(before, same, "left").select(
        F.col("_product_category").alias("product_category"),
        F.col("_purchase_date").alias("purchase_date"),
        orders.alias("orders_before"),
        (orders + F.col("_orders")).alias("orders_after"),
        sales.alias("sales_before"),
        (sales + F.col("_sales")).cast("decimal(38,2)").alias("sales_after"),
    )


def preview_rows(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-k)."""
    ordered = df if order_by is None else df.orderBy(*order_by)
    return ordered.limit(n)


def preview_recent_purchases(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent purchases; ties broken by customer and then by
    every other column, NULLs last."""
    rest = [c for c in facts.columns if c not in ("purchase_date", "customer_id")]
    order = [F.col("purchase_date").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in rest]
    return preview_rows(facts, n, order)


def review_length_stats(facts: DataFrame, long_above: int = 1000) -> DataFrame:
    """Per stored category with reviews: count, mean and max length in code
    points, empty reviews and reviews longer than ``long_above``."""
    length = F.char_length("review")
    return (
        facts.where(F.col("review").isNotNull())
        .groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg(length).cast("double").alias("mean_length"),
            F.max(length).cast("bigint").alias("max_length"),
            F.count_if(length == 0).alias("empty_reviews"),
            F.count_if(length > long_above).alias("long_reviews"),
        )
    )


def rating_vs_sentiment_pivot(facts: DataFrame, positive: str = POSITIVE_WORD, negative: str = NEGATIVE_WORD) -> DataFrame:
    """Whole-star rating against review sentiment: one row per stars value
    with counts of positive-only, negative-only, both, neither and no review."""
    pos = mentions("review", positive)
    neg = mentions("review", negative)
    has = F.col("review").isNotNull()
    return facts.groupBy(F.col("rating").cast("bigint").alias("stars")).agg(
        F.count_if(has & pos & ~neg).alias("positive_only"),
        F.count_if(has & neg & ~pos).alias("negative_only"),
        F.count_if(has & pos & neg).alias("both"),
        F.count_if(has & ~pos & ~neg).alias("neither"),
        F.count_if(~has).alias("no_review"),
    )


def review_sentiment_normalised(facts: DataFrame, positive: str = POSITIVE_WORD, negative: str = NEGATIVE_WORD) -> DataFrame:
    """Review sentiment after Unicode compatibility folding, full case
    folding and white-space collapsing, so 'ＧＯＯＤ' counts as positive."""
    folded = facts.select("product_category", normalise_review(F.col("review")).alias("folded"))
    return folded.groupBy("product_category").agg(
        F.count("folded").alias("reviews"),
        F.count_if(F.col("folded").contains(positive)).alias("positive"),
        F.count_if(F.col("folded").contains(negative)).alias("negative"),
    )


def word_ratings(rated: DataFrame) -> DataFrame:
    """Number and average rating of the reviews that contain each word.

    Words are the longest runs of letters, in lower case.  A review counts once for
    each of its words, however often it has it.  Rows without a review or a rating do
    not count.  Reviews are split into words row by row and counted before the
    shuffle, so only one partial count per word leaves a task.  The mean is exact
    until its last division.
    """
    words = F.transform(F.regexp_extract_all("review", F.lit(r"(\p{L}+)")), F.lower)
    reviewed = rated.where(F.col("review").isNotNull() & F.col("rating").isNotNull())
    return (
        reviewed.select(unscaled_cents("rating").alias("cents"), F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("cents").alias("_cents"))
        .select("word", "reviews", (F.col("_cents") / (F.col("reviews") * 100)).alias("avg_rating"))
    )
