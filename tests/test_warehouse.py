import datetime as dt
from decimal import Decimal

import pytest

from basketry.operators.merge import merge_upsert
from basketry.plans import loads
from basketry.schemas import FACT_SCHEMA
from basketry.sources import warehouse

# Made-up fact rows for the test.
ROWS = [
    (1, 1, dt.date(2022, 1, 3), 1, Decimal("10.00"), Decimal("10.00"), Decimal("4.00"), "good", "Mobile phones", dt.datetime(2022, 1, 4)),
    (2, 1, dt.date(2022, 1, 4), 2, Decimal("10.00"), Decimal("20.00"), Decimal("2.00"), "bad", "Mobile phones", dt.datetime(2022, 1, 5)),
    (3, 5, dt.date(2022, 1, 10), 1, Decimal("5.00"), Decimal("5.00"), None, None, "Clothing", dt.datetime(2022, 1, 11)),
    (4, 1, dt.date(2022, 1, 11), 1, Decimal("10.00"), Decimal("10.00"), Decimal("5.00"), "Good!", "Mobile phones", dt.datetime(2022, 1, 12)),
    (5, 1, None, 1, Decimal("10.00"), Decimal("10.00"), Decimal("3.00"), "not good", "Mobile phones", dt.datetime(2022, 1, 12)),
]


@pytest.fixture()
def db(spark):
    return loads.open_warehouse(spark, spark.createDataFrame(ROWS, FACT_SCHEMA))


def test_views_follow_table_swaps(spark, db):
    loads.rebuild_reports(spark, db)
    assert [tuple(r) for r in spark.table(f"{db}.satisfactory_score").collect()] == [("Mobile phones", 4, 4, 75)]
    assert spark.table(f"{db}.most_popular_categories").first().total_orders == 4
    fewer = spark.table(f"{db}.transactions").where("customer_id <> 5")
    warehouse.replace_table(spark, fewer, f"{db}.transactions")
    loads.rebuild_reports(spark, db)
    assert [tuple(r) for r in spark.table(f"{db}.satisfactory_score").collect()] == []
    assert spark.table(f"{db}.most_popular_categories").first().total_orders == 3
    week = spark.table(f"{db}.most_profitable_week").first()
    assert (week.week_number, week.total_purchases, week.total_price) == (1, 2, Decimal("30.00"))


def test_truncate_keeps_schema_and_append_conforms(spark, db):
    name = f"{db}.sales_per_product"
    warehouse.truncate_table(spark, name)
    assert spark.table(name).count() == 0
    rows = spark.createDataFrame([("x", "2022-01-01", 1.5)], "product_category string, purchase_date string, total_sales double")
    warehouse.append_table(spark, rows, name)
    warehouse.append_table(spark, rows, name)
    got = spark.table(name).collect()
    assert [tuple(r) for r in got] == [("x", dt.date(2022, 1, 1), Decimal("1.50"))] * 2
    assert dict(spark.table(name).dtypes)["total_sales"] == "decimal(38,2)"


def test_merge_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame(ROWS, FACT_SCHEMA)
    source = target.where("customer_id = 1").unionByName(target.where("customer_id = 1"))
    with pytest.raises(ValueError):
        merge_upsert(target, source, check_unique=True)


def test_merge_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame(ROWS, FACT_SCHEMA)
    source = spark.createDataFrame(
        [
            (2, 9, None, 1, None, None, None, None, "Make-up", dt.datetime(2023, 1, 1)),
            (7, 10, dt.date(2023, 1, 1), 1, Decimal("1.00"), Decimal("1.00"), None, "new", "Beauty", dt.datetime(2023, 1, 1)),
        ],
        FACT_SCHEMA,
    )
    merged = {r.customer_id: r for r in merge_upsert(target, source).collect()}
    assert set(merged) == {1, 2, 3, 4, 5, 7}
    assert merged[2].product_id == 9 and merged[2].review is None and merged[2].purchase_date is None
    assert merged[7].review == "new"
    assert merged[1].review == "good"


def test_sql_transform_chains(spark):
    df = spark.createDataFrame(ROWS, FACT_SCHEMA)
    step = df.transform(
        warehouse.sql_transform, "SELECT product_category, count(*) AS n FROM {input_table} GROUP BY 1"
    )
    assert {r.product_category: r.n for r in step.collect()} == {"Mobile phones": 4, "Clothing": 1}
    viewed = warehouse.sql_over_view(df, "made_up_facts", "SELECT max(customer_id) AS m FROM made_up_facts")
    assert viewed.first().m == 5
