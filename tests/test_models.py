import datetime as dt

import numpy as np
import pytest
from basketry.plans import purchases
from tests.oracle import duck


def test_segments_cover_every_customer_once(spark, small_dir):
    seg = purchases.customer_kmeans_segments(spark, small_dir)
    rows = seg.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids))
    sql = f"WITH {purchases.PURCHASES_CTE} SELECT count(DISTINCT customer_id) FROM purchases"
    assert len(ids) == duck(small_dir).sql(sql).fetchall()[0][0]
    assert {r.segment for r in rows} <= set(range(5))
    again = {r.customer_id: r.segment for r in purchases.customer_kmeans_segments(spark, small_dir).collect()}
    assert again == {r.customer_id: r.segment for r in rows}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_forecast_matches_least_squares(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    got = {(r.product_category, r.weeks_ahead): (r.week_start, r.forecast_revenue) for r in purchases.category_sales_forecast(spark, folder).collect()}
    sql = f"""WITH {purchases.PURCHASES_CTE}
    SELECT product_category, CAST(date_trunc('week', purchase_day) AS DATE) AS w,
           CAST(coalesce(sum(total_price), 0) AS DOUBLE) FROM purchases GROUP BY 1, 2"""
    weekly = {}
    for cat, week, revenue in duck(folder).sql(sql).fetchall():
        weekly.setdefault(cat, {})[week] = revenue
    for cat, series in weekly.items():
        # The landing days end on a Sunday, which completes its week.
        last = dt.date(2023, 12, 25)
        first = min(series)
        if first > last:
            assert (cat, 1) not in got
            continue
        t = np.arange(-((last - first).days // 7), 1, dtype=float)
        y = np.array([series.get(last + dt.timedelta(days=7 * int(i)), 0.0) for i in t])
        slope, intercept = np.polyfit(t, y, 1) if len(t) > 1 else (0.0, y[0])
        for h in range(1, 5):
            week, value = got[(cat, h)]
            assert week == last + dt.timedelta(days=7 * h)
            assert value == pytest.approx(intercept + slope * h, rel=1e-6, abs=1e-6)
