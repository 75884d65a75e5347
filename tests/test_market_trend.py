"""The market trend against exact figures of each twelve months."""

import datetime as dt

import pytest

from tablecraft.plans import property_sales
from tablecraft.sources.tables import read_table


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_every_month_covers_the_last_twelve(spark, data_root, tables):
    cleaned = property_sales.clean_sales(read_table(spark, str(data_root / tables), "property_sales"))
    sales = {}
    for r in cleaned.select("land_use", "sale_date_converted", "parcel_id", "sale_price").collect():
        if r[1]:
            sales.setdefault(r[0], []).append((r[1].year * 12 + r[1].month - 1, r[2], r[3]))
    found = {(r.land_use, r.month.year * 12 + r.month.month - 1): r for r in property_sales.market_trend(cleaned).collect()}
    assert len(found) == sum(max(s)[0] - min(s)[0] + 1 for s in ([(m,) for m, *_ in rows] for rows in sales.values()))
    for (land_use, month), r in found.items():
        rows = [s for s in sales[land_use] if month - 12 < s[0] <= month]
        parcels, prices = len({p for _, p, _ in rows} - {None}), sorted(p for *_, p in rows if p is not None)
        assert r.n_sales == len(rows) and abs(r.n_parcels - parcels) <= max(1, 0.05 * parcels)
        if prices:
            slack = max(1, 0.01 * len(prices))
            below, upto = sum(p < r.median_price for p in prices), sum(p <= r.median_price for p in prices)
            assert r.median_price in prices and below - slack <= len(prices) / 2 <= upto + slack
        else:
            assert r.median_price is None
        earlier = found.get((land_use, month - 12))
        if earlier and earlier.median_price and prices:
            assert r.change_pct == pytest.approx((r.median_price / earlier.median_price - 1) * 100)
        else:
            assert r.change_pct is None


def test_months_without_sales_and_unpriced_sales(spark):
    rows = [("a", dt.date(2020, 1, 31), "p", 10.0), ("a", dt.date(2021, 3, 1), "p", None), (None, dt.date(2020, 5, 5), None, 3.0)]
    cleaned = spark.createDataFrame(rows, "land_use string, sale_date_converted date, parcel_id string, sale_price double")
    found = {(r[0], r[1]): tuple(r)[2:] for r in property_sales.market_trend(cleaned).collect()}
    assert len(found) == 15 + 1
    assert found["a", dt.date(2020, 12, 1)] == (1, 1, 10.0, None)
    assert found["a", dt.date(2021, 1, 1)] == (0, 0, None, None)
    assert found["a", dt.date(2021, 3, 1)] == (1, 1, None, None)
    assert found[None, dt.date(2020, 5, 1)] == (1, 0, 3.0, None)
