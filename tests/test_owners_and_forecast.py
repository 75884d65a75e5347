"""Linked groups, owner portfolios and temperature forecasts, checked against plain Python."""

import random
from collections import defaultdict

import duckdb
import pandas as pd
import pytest

from tablecraft.operators.components import linked_groups
from tablecraft.plans import owners, temperature_forecast
from tablecraft.sources.tables import read_table


def groups_of(links):
    """Label of each node, links followed one after the other."""
    label = {}

    def find(node):
        label.setdefault(node, node)
        while label[node] != node:
            label[node] = label[label[node]]
            node = label[node]
        return node

    for a, b in links:
        label[find(a)] = find(b)
    return {node: find(node) for node in list(label)}


def as_sets(pairs):
    sets = defaultdict(set)
    for node, label in pairs:
        sets[label].add(node)
    return sorted(map(sorted, sets.values()))


def test_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(1001, 1000), (1002, 1001)]
    links += [(rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(250)]
    links = [(a, b) for a, b in links if a != b]
    found = linked_groups(spark.createDataFrame(links + [(None, 1), (5000, 5000)], "a long, b long")).collect()
    assert as_sets(found) == as_sets(groups_of(links).items())
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_portfolios_match_following_each_link(spark, data_root, tmp_path, tables):
    folder = str(data_root / tables)
    rows = duckdb.sql(
        f"SELECT unique_id, parcel_id, owner_name, owner_address FROM '{folder}/property_sales.parquet' "
        "WHERE owner_name IS NOT NULL OR owner_address IS NOT NULL"
    ).fetchall()
    plain = lambda text: (text or "").lower().replace(" ", "")
    links, nodes = [], []
    for i, (_, _, name, address) in enumerate(rows):
        name, address = plain(name), plain(address)
        keys = [("n", name)] * bool(name) + [("a", address)] * any(c in "0123456789" for c in address)
        nodes.append(keys)
        links += [(("r", i), key) for key in keys] or [(("r", i), ("r", i))]
    label = groups_of(links)
    owned = defaultdict(list)
    for i, row in enumerate(rows):
        owned[label["r", i]].append((row, nodes[i]))
    expected = []
    for records in owned.values():
        parcels = {row[1] for row, _ in records} - {None}
        keys = {key for _, own in records for key in own}
        if len(parcels) > 1:
            names = [row[2] for row, _ in records if plain(row[2])]
            n_names = sum(kind == "n" for kind, _ in keys)
            expected.append((
                min(row[0] for row, _ in records), min(names, key=str.encode, default=None), len(records), len(parcels),
                n_names, len(keys) - n_names,
            ))
    written = str(tmp_path / "owners")
    assert sorted(map(tuple, owners.owner_portfolios(spark, folder, written).collect())) == sorted(expected)
    assert spark.read.parquet(written).count() == len(rows)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_forecasts_beat_repeating_the_week_before(spark, data_root, tmp_path, tables):
    written = str(tmp_path / "forecast")
    rows = temperature_forecast.weather_temperature_forecast(spark, str(data_root / tables), written).toPandas()
    hourly = temperature_forecast.hourly_temperatures(read_table(spark, str(data_root / tables), "weather_obs")).toPandas()
    before = hourly.assign(hour=hourly["hour"] + pd.Timedelta(hours=168)).rename(columns={"temp": "earlier"})
    both = rows.merge(before, on=["station", "hour"])
    assert len(both) > 100 and rows["temp_forecast"].notna().all()
    assert (both["temp"] - both["temp_forecast"]).abs().mean() < 0.9 * (both["temp"] - both["earlier"]).abs().mean()
    coming = spark.read.parquet(written).toPandas()
    assert (coming.groupby("station").size() == 168).all()
    assert (coming.groupby("station")["hour"].min() > rows.groupby("station")["hour"].max()).all()


def test_forecasts_rest_on_earlier_weeks_alone(spark, data_root):
    hourly = temperature_forecast.hourly_temperatures(read_table(spark, str(data_root / "sf0.01"), "weather_obs")).toPandas()
    week = hourly["hour"] > hourly["hour"].max() - pd.Timedelta(hours=168)
    changed = hourly.assign(temp=hourly["temp"].where(~week, 99.0))
    results = []
    for table in (hourly, changed):
        frame = spark.createDataFrame(table).selectExpr("station", "cast(hour AS timestamp_ntz) AS hour", "temp")
        found = temperature_forecast.forecast_last_week(frame).collect()
        results.append({(r["station"], r["hour"]): round(r["temp_forecast"], 9) for r in found})
    assert results[0] == results[1] and results[0]
