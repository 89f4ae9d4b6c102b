"""Compare deterministic models with NumPy reference implementations on a small synthetic dataset."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from fleetwatt import Fleet
from fleetwatt.models.baseline import clipped_baseline
from fleetwatt.models.drift import detect_efficiency_drift
from fleetwatt.models.outliers import multivariate_anomalies
from fleetwatt.models.seasons import decompose_efficiency, fit_seasonal_curves
from tests.support import NAN, assert_same_rows, asset, reading, write_fleet

CUTOFF = date(2024, 1, 1)

# Asset ID -> (asset type, number of days with readings).
HISTORIES = {
    "steady": ("Wind Turbine", 430),
    "busy": ("Wind Turbine", 430),
    "wearing": ("Wind Turbine", 430),
    "young": ("Wind Turbine", 25),
    "frozen": ("Solar Array", 400),
    "lockstep": ("Solar Array", 400),
    "dead": ("Substation", 120),
    "once": ("wind turbine", 1),
    "unregistered": (None, 400),
}


def generate_readings() -> list[dict]:
    rng = np.random.default_rng(4)
    rows = []
    for asset_id, (_, n_days) in HISTORIES.items():
        for offset in range(n_days):
            for sample in range(3 if asset_id == "busy" else 1):
                reading_date = date(2023, 1, 1) + timedelta(days=offset)
                degradation = 0.2 * (asset_id == "wearing" and offset > 200)
                row = reading(
                    asset_id,
                    reading_date.isoformat(),
                    reading_id=f"{asset_id}-{offset}-{sample}",
                )
                row["efficiency"] = (
                    0.0
                    if asset_id == "dead"
                    else rng.normal(0.8 + 0.1 * np.cos(offset / 58) - degradation, 0.03)
                )
                row["vibration_mm"] = (
                    0.1 if asset_id == "frozen" else round(rng.lognormal(-0.5, 0.8), 2)
                )
                row["temperature_c"] = (
                    40
                    + 10 * row["vibration_mm"]
                    + (0 if asset_id == "lockstep" else rng.normal(0, 5))
                )
                rows.append(row)
    for row in rng.choice(rows, 150):
        column = rng.choice(["efficiency", "vibration_mm", "temperature_c"])
        row[column] = rng.choice(
            [None, NAN if row["asset_id"] in ("frozen", "lockstep") else 9.9]
        )
    for row in rng.choice(rows, 10):
        row["date"] = None
    rows.append(reading("steady", None, reading_id="wild", vibration_mm=1e12))
    rows_to_revise = rng.choice(rows, 40, replace=False)
    rows += [
        {
            **row,
            "received_at": row["received_at"] + timedelta(days=3),
            "efficiency": 0.3,
        }
        for row in rows_to_revise
    ]
    return rows + rows[::50]


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory) -> Fleet:
    assets = [
        asset(asset_id, asset_type)
        for asset_id, (asset_type, _) in HISTORIES.items()
        if asset_type
    ] + [asset("silent")]
    data_dir = tmp_path_factory.mktemp("histories")
    return Fleet(
        spark, write_fleet(data_dir, assets=assets, sensor_readings=generate_readings())
    )


@pytest.fixture(scope="module")
def registered(fleet) -> pd.DataFrame:
    readings = pd.read_parquet(f"{fleet.folder}/sensor_readings.parquet")
    return readings.merge(
        pd.read_parquet(f"{fleet.folder}/assets.parquet"), on="asset_id"
    )


@pytest.fixture(scope="module")
def plausible(registered) -> pd.DataFrame:
    return registered[registered.date.notna() & registered.efficiency.between(0, 1)]


@pytest.fixture(scope="module")
def daily(plausible) -> pd.DataFrame:
    return plausible.groupby(
        ["asset_id", "asset_type", "date"], as_index=False
    ).efficiency.mean()


def test_clipped_baseline(fleet, registered):
    expected = []
    for asset_id, group in registered.dropna(subset="vibration_mm").groupby("asset_id"):
        inliers = group.vibration_mm.to_numpy()
        n_passes = 0
        while (
            outlier_mask := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any():
            inliers = inliers[~outlier_mask]
            n_passes = n_passes + 1
        expected.append(
            (
                asset_id,
                len(group),
                len(inliers),
                n_passes,
                inliers.mean(),
                inliers.mean() + 3 * inliers.std(),
            )
        )
    assert max(row[3] for row in expected) > 4
    assert_same_rows(clipped_baseline(fleet.assets, fleet.readings), expected)


def test_efficiency_decomposition(fleet, plausible):
    with_month = plausible.assign(month=[f"{day:%Y-%m}" for day in plausible.date])
    monthly_means = (
        with_month.groupby(["asset_id", "asset_type", "month"])
        .efficiency.mean()
        .to_dict()
    )

    def fit_least_squares(observations):
        sum_products = defaultdict(float)
        sum_squares = defaultdict(float)
        for key, x, weight in observations:
            sum_products[key] += x * weight
            sum_squares[key] += weight * weight
        return {
            key: sum_products[key] / sum_squares[key] if sum_squares[key] else 0.0
            for key in sum_products
        }

    factor = defaultdict(lambda: 1.0)
    for _ in range(10):
        base = fit_least_squares(
            (asset_id, x, factor[asset_type, month])
            for (asset_id, asset_type, month), x in monthly_means.items()
        )
        factor = fit_least_squares(
            ((asset_type, month), x, base[asset_id])
            for (asset_id, asset_type, month), x in monthly_means.items()
        )
    expected = [
        (asset_id, month, x, base[asset_id], factor[asset_type, month])
        for (asset_id, asset_type, month), x in monthly_means.items()
    ]
    assert_same_rows(decompose_efficiency(fleet.assets, fleet.readings), expected)


def test_seasonal_curve_fit(fleet, daily):
    expected = []
    for asset_id, group in daily.groupby("asset_id"):
        days = np.array([day.timetuple().tm_yday for day in group.date])
        if len(set(days)) >= 90:
            angles = 2 * np.pi * days / 365
            design_matrix = np.column_stack(
                [np.ones(len(days)), np.cos(angles), np.sin(angles)]
            )
            (a, b, c), (rss,), *_ = np.linalg.lstsq(design_matrix, group.efficiency)
            amplitude = np.hypot(b, c)
            expected.append(
                (
                    asset_id,
                    len(days),
                    a,
                    a + amplitude,
                    a - amplitude,
                    np.sqrt(rss / len(days)),
                )
            )
    assert_same_rows(fit_seasonal_curves(fleet.assets, fleet.readings), expected)


def test_min_days_of_year_counts_distinct_days_across_years(fleet, daily):
    max_days = max(
        len({day.timetuple().tm_yday for day in group.date})
        for _, group in daily.groupby("asset_id")
    )
    assert not fit_seasonal_curves(
        fleet.assets, fleet.readings, min_days_of_year=max_days
    ).isEmpty()
    assert fit_seasonal_curves(
        fleet.assets, fleet.readings, min_days_of_year=max_days + 1
    ).isEmpty()


def test_efficiency_drift(fleet, daily):
    deviations = daily.assign(
        x=daily.efficiency
        - daily.groupby(["asset_type", "date"]).efficiency.transform("mean")
    )
    expected = []
    for asset_id, group in deviations.sort_values("date").groupby("asset_id"):
        target = group.x.iloc[:30].mean()
        cusum = 0.0
        n_alarms = 0
        for row in group.iloc[30:].itertuples():
            cusum = max(0.0, cusum + target - row.x - 0.04)
            if cusum > 1.500000001:
                n_alarms += 1
                expected.append((asset_id, row.date, n_alarms, cusum))
                cusum = 0.0
    assert len(expected) > 3
    assert_same_rows(detect_efficiency_drift(fleet.assets, fleet.readings), expected)


def test_multivariate_anomalies(fleet, registered):
    feature_cols = ["efficiency", "temperature_c", "vibration_mm"]
    latest_readings = registered.sort_values("received_at").drop_duplicates(
        "reading_id", keep="last"
    )
    expected = []
    for asset_id, group in latest_readings.dropna(
        subset=["date", *feature_cols]
    ).groupby("asset_id"):
        history = group[group.date < CUTOFF][feature_cols]
        if (
            len(history) < 60
            or (history.nunique() == 1).any()
            or np.linalg.det(history.corr()) < 1e-6
        ):
            continue
        for row in group[group.date >= CUTOFF].itertuples():
            deviation = (
                np.array([row.efficiency, row.temperature_c, row.vibration_mm])
                - history.mean().to_numpy()
            )
            score = deviation @ np.linalg.solve(history.cov(), deviation)
            if score > 5:
                over_limit = row.vibration_mm > 2.5 or row.temperature_c > 70
                expected.append((row.reading_id, asset_id, row.date, score, over_limit))
    assert {row[1] for row in expected} == {"steady", "busy", "wearing"}
    assert_same_rows(
        multivariate_anomalies(fleet.assets, fleet.readings, CUTOFF, score_limit=5),
        expected,
    )
