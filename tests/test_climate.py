"""Sensor breaks and comparable means against SQL, brute-force least squares and planted shifts."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from oracle import duck, duck_rows, spark_rows
from stationlake.operators import climate
from stationlake.plans import expected_sql as sql
from stationlake.plans import upkeep
from stationlake.schemas import STATIONS

DAY = dt.date(2025, 1, 1)


def table(spark, values: dict[tuple[str, int], float | None]):
    """A stored table from values by station and day number."""
    return spark.createDataFrame([(i, DAY + dt.timedelta(d), None if v is None else float(v), None, None) for (i, d), v in values.items()], STATIONS)


def fitted(values: dict) -> dict[str, tuple]:
    """Network, days, plain and adjusted mean of every station, by one dense least-squares fit for each network."""
    rows = {k: v for k, v in values.items() if v is not None and np.isfinite(v) and v >= climate.COLDEST}
    network = {i: i for i, _ in rows}
    by_day = {}
    for i, d in rows:
        by_day.setdefault(d, []).append(i)
    for _ in network:
        for ids in by_day.values():
            least = min(network[i] for i in ids)
            network.update({i: least for i in ids})
    out = {}
    for name in set(network.values()):
        used = [k for k in rows if network[k[0]] == name]
        ids, days = sorted({i for i, _ in used}), sorted({d for _, d in used})
        a = np.zeros((len(used) + 1, len(ids) + len(days)))
        for r, (i, d) in enumerate(used):
            a[r, ids.index(i)] = a[r, len(ids) + days.index(d)] = 1
            a[-1, len(ids) + days.index(d)] += 1
        x = np.linalg.lstsq(a, np.array([rows[k] for k in used] + [0.0]), rcond=None)[0]
        for n, i in enumerate(ids):
            own = [rows[k] for k in used if k[0] == i]
            out[i] = (name, len(own), np.mean(own), x[n])
    return out


def assert_fitted(found, values: dict) -> None:
    want = fitted(values)
    rows = {r["id"]: tuple(r)[1:] for r in found.collect()}
    assert {i: r[:2] for i, r in rows.items()} == {i: r[:2] for i, r in want.items()}
    allowed = 1e-7 * max(abs(v) for v in values.values() if v is not None and np.isfinite(v) and v >= climate.COLDEST)
    for i, r in rows.items():
        assert r[2:] == pytest.approx(want[i][2:], abs=allowed, rel=0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_breaks_match_expected_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert spark_rows(upkeep.sensor_breaks(spark, folder)) == duck_rows(duck(folder), sql.SENSOR_BREAKS_SQL)


def test_a_changed_sensor_is_found(spark):
    random = np.random.default_rng(5)
    values = {(f"s{i}", d): 10 * np.sin(d / 9) + i + random.normal(0, 0.1) for i in range(9) for d in range(60)}
    values |= {("s4", d): values["s4", d] - 6 for d in range(40, 60)}
    found = {r["id"]: r for r in climate.sensor_breaks(table(spark, values | {("one", 3): 1.0, ("none", 3): None})).collect()}
    assert set(found) == {f"s{i}" for i in range(9)}
    changed = min(found.values(), key=lambda r: r["p_value"])
    assert (changed["id"], changed["break_date"]) == ("s4", DAY + dt.timedelta(40))
    assert changed["p_value"] < 1e-6


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_means_equal_a_dense_fit(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    stored = duck(folder).execute(f"WITH {sql.MERGED_CTE} SELECT id, date, tmax FROM merged").fetchall()
    assert_fitted(upkeep.comparable_station_means(spark, folder), {(i, d): v for i, d, v in stored})


def test_means_of_separate_and_chained_networks(spark):
    random = np.random.default_rng(6)
    chain = {(f"c{i:02}", d): random.normal(10, 9) for i in range(30) for d in (i, i + 1)}
    apart = {("b", 90): 4.0, ("a", 90): 8.0, ("a", 91): 1.0, ("z", 99): 7.0}
    odd = {("z", 98): float("nan"), ("y", 99): -9999.0, ("x", 90): None, ("w", 91): float("inf")}
    values = chain | apart | odd
    assert_fitted(climate.comparable_station_means(climate.station_histories(table(spark, values)).repartition(5)), values)
    assert climate.comparable_station_means(climate.station_histories(table(spark, odd))).count() == 0


def test_missing_summers_do_not_cool_a_station(spark):
    season = {d: 15 * np.sin(d * np.pi / 60) for d in range(120)}
    values = {("all", d): 10 + t for d, t in season.items()} | {("winter", d): 12 + season[d] for d in range(60, 120)}
    found = {r["id"]: r for r in climate.comparable_station_means(climate.station_histories(table(spark, values))).collect()}
    assert found["winter"]["plain_mean"] < found["all"]["plain_mean"]
    assert found["winter"]["adjusted_mean"] - found["all"]["adjusted_mean"] == pytest.approx(2)
