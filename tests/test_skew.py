"""Hot keys: one parcel with a third of the rows, and a large group of copies.

The cleaning must give the same rows as a plain pandas version of its steps, and its plan
must not sort a parcel's or a sale's rows in one task (no window over the keys).
"""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from tablecraft.plans import property_sales

SCHEMA = (
    "unique_id long, parcel_id string, land_use string, property_address string, sale_date timestamp_ntz, "
    "sale_price double, legal_reference string, sold_as_vacant string, owner_name string, owner_address string, "
    "acreage double, tax_district string, land_value double, building_value double, total_value double, "
    "year_built int, bedrooms int, full_bath int, half_bath int"
)


def made_up_register(n=3000, seed=4):
    """A small invented register with one hot parcel and one large group of copies."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        parcel = "HOT" if hot else (None if i % 97 == 0 else f"P{rnd.randrange(300)}")
        copy = hot and i % 2 == 0
        address = None if rnd.random() < 0.2 else rnd.choice(["1 A ST, X", "2 B RD,Y", "NO COMMA", "3 C, Z, W"])
        day = dt.datetime(2015, 1, 1) + dt.timedelta(days=0 if copy else rnd.randrange(30), hours=rnd.choice([0, 9]))
        rows.append((
            10_000 + i if not copy else 50_000 - i, parcel, "RES",
            "1 A ST, X" if copy else address, day, 100.0 if copy else float(rnd.randrange(5)),
            "L-COPY" if copy else f"L-{rnd.randrange(50)}", rnd.choice(["Y", "n ", "Yes", None, " No"]),
            None, rnd.choice([None, "1 ST. ANN, X, ZZ", "A, B, C", "X, ZZ"]), 0.5, "D1",
            1.0, None, 2.0, 2000, 3, 2, None,
        ))
    return rows


def pandas_clean(rows):
    cols = [c.split()[0] for c in SCHEMA.split(", ")]
    df = pd.DataFrame(rows, columns=cols).astype(object)
    df["sale_date_converted"] = df["sale_date"].map(lambda t: t.date())
    donors = df[df.property_address.notna() & df.parcel_id.notna()].groupby("parcel_id")["property_address"].min()
    fill = df.parcel_id.map(lambda p: donors.get(p) if p is not None else None)
    df["property_address"] = df.property_address.where(df.property_address.notna(), fill)

    def split(a):
        if a is None or (isinstance(a, float) and pd.isna(a)):
            return None, None
        return (a.split(",", 1)[0], a.split(",", 1)[1]) if "," in a else (None, a)

    def owner(a, n):
        if a is None:
            return None
        parts = a.replace(".", ",").split(",")
        if len(parts) > 4 or len(parts) < n:
            return None
        return parts[-n] or None

    def recode(v):
        if v is None:
            return None
        key = v.rstrip(" ").upper()
        return {"Y": "Yes", "N": "No"}.get(key, v)

    df["property_split_address"] = df.property_address.map(lambda a: split(a)[0])
    df["property_split_city"] = df.property_address.map(lambda a: split(a)[1])
    for name, n in (("owner_split_address", 3), ("owner_split_city", 2), ("owner_split_state", 1)):
        df[name] = df.owner_address.map(lambda a, n=n: owner(a, n))
    df["sold_as_vacant"] = df.sold_as_vacant.map(recode)
    keys = ["parcel_id", "property_address", "sale_price", "sale_date_converted", "legal_reference"]
    keyed = df.assign(**{f"k_{k}": df[k].map(lambda v: "<null>" if v is None else v) for k in keys})
    kept = keyed.loc[keyed.groupby([f"k_{k}" for k in keys])["unique_id"].idxmin()]
    return kept.drop(columns=[c for c in kept.columns if c.startswith("k_")] + [
        "owner_address", "tax_district", "property_address", "sale_date"
    ])


def test_cleaning_with_hot_parcel_matches_pandas(spark):
    rows = made_up_register()
    sales = spark.createDataFrame(rows, SCHEMA)
    cleaned = property_sales.clean_sales(sales)
    want = pandas_clean(rows)[cleaned.columns]
    got = {r.unique_id: tuple(r) for r in cleaned.collect()}
    expected = {int(r[0]): tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in r) for r in want.itertuples(index=False)}
    assert got.keys() == expected.keys()
    assert got == expected
    hot_copies = [r for r in rows if r[6] == "L-COPY"]
    assert len(hot_copies) > len(rows) // 7
    assert min(r[0] for r in hot_copies) in got


def test_cleaning_plan_has_no_window_over_hot_keys(spark):
    sales = spark.createDataFrame(made_up_register(300), SCHEMA)
    plan = property_sales.clean_sales(sales)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_coverage_with_a_hot_location_matches_pandas(spark):
    from tablecraft.plans import epidemic

    rnd = random.Random(12)
    days = [dt.datetime(2021, 1, 1) + dt.timedelta(days=d) for d in range(40)]
    cases, vacc = [], []
    for i in range(3000):
        hot = i % 3 == 0
        location = "HOT" if hot else f"L{rnd.randrange(30)}"
        continent = None if location == "L0" else ("" if location == "L1" else "Asia")
        cases.append((continent, location, rnd.choice(days[:5] if hot else days), float(rnd.choice([1000, 2000]))))
    for i in range(1500):
        location = "HOT" if i % 3 == 0 else f"L{rnd.randrange(30)}"
        vacc.append((location, rnd.choice(days), rnd.choice([None, "", " 7", str(rnd.randrange(100))])))
    c = spark.createDataFrame(cases, "continent string, location string, date timestamp_ntz, population double")
    v = spark.createDataFrame(vacc, "location string, date timestamp_ntz, new_vaccinations string")
    got = epidemic.coverage_of(c, v).collect()

    cf = pd.DataFrame(cases, columns=["continent", "location", "date", "population"])
    vf = pd.DataFrame(vacc, columns=["location", "date", "new_vaccinations"])
    paired = cf[cf.continent.notna()].merge(vf, on=["location", "date"])
    paired["n"] = paired.new_vaccinations.map(lambda t: None if t is None else (0 if t.strip() == "" else int(t.strip())))
    daily = paired.groupby(["location", "date"])["n"].sum(min_count=1).sort_index()
    seen = daily.notna().groupby(level=0).cumsum()
    running = daily.fillna(0).groupby(level=0).cumsum().where(seen > 0)
    def as_text(row):
        return tuple(str(x) for x in row)

    want = sorted(
        (
            (r.location, r.date.to_pydatetime(), r.new_vaccinations,
             None if pd.isna(running[(r.location, r.date)]) else int(running[(r.location, r.date)]))
            for r in paired.itertuples()
        ),
        key=as_text,
    )
    have = sorted(((r.location, r.date, r.new_vaccinations, r.rolling_people_vaccinated) for r in got), key=as_text)
    assert have == want
    assert len(got) > 1000 and sum(1 for r in got if r.location == "HOT") > len(got) // 3


def test_coverage_splits_a_hot_location_day(spark):
    from tablecraft.plans import epidemic

    day = dt.datetime(2021, 1, 1)
    cases = spark.range(60_000).selectExpr(
        "'Asia' AS continent", "if(id % 3 = 0, concat('L', id), 'HOT') AS location", "1000D AS population"
    ).withColumn("date", F.lit(day).cast("timestamp_ntz"))
    vaccinations = cases.select("location", "date").distinct().withColumn("new_vaccinations", F.lit("1"))
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        coverage = epidemic.coverage_of(cases.repartition(16), vaccinations.repartition(4))
        assert coverage.count() == 60_000
        rows = coverage.where("location = 'HOT'").agg(F.max("rolling_people_vaccinated")).first()
        assert rows[0] == 40_000
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
