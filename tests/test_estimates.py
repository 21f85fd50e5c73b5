"""Queries without an exact SQL statement, checked against brute force:
approximate quantiles and distinct counts, the seeded sample, anomaly flags
and the two models."""

import math

import numpy as np
import pandas as pd
import pytest

from fleetscore.operators import anomaly, stats
from fleetscore.plans import batch
from fleetscore.plans.common import clean_records, feature_rows


@pytest.fixture(scope="module")
def clean_pd(spark, odd):
    return clean_records(spark, odd).toPandas()


def _rank_ok(values, q, got):
    """``got`` is a value of the group whose 1-based rank r has |r - q n| <= 0.01 n,
    or the exact nearest-rank value (rank ceil(q n)), which small groups need
    because no rank may lie that close to q n."""
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    ranks = np.nonzero(v == got)[0] + 1
    exact = v[max(math.ceil(q * n), 1) - 1]
    return got == exact or (len(ranks) > 0 and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1e-9)


def test_delivery_time_quantiles(spark, odd, clean_pd):
    out = batch.approx_delivery_time_quantiles(spark, odd).toPandas()
    groups = clean_pd.dropna(subset=["delivery_time_hours"]).groupby("delivery_partner")["delivery_time_hours"]
    assert len(out) == groups.ngroups
    for _, row in out.iterrows():
        vals = groups.get_group(row["delivery_partner"]).to_numpy()
        assert row["points"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, row[col]), (row["delivery_partner"], col)


def test_cost_quantiles(spark, odd, clean_pd):
    out = batch.approx_cost_quantiles(spark, odd).toPandas()
    groups = clean_pd.dropna(subset=["delivery_cost"]).groupby(["delivery_mode", "region"])["delivery_cost"]
    assert len(out) == groups.ngroups
    for _, row in out.iterrows():
        vals = groups.get_group((row["delivery_mode"], row["region"])).to_numpy()
        assert row["points"] == len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            assert _rank_ok(vals, q, row[col])


def test_distinct_ids(spark, odd, clean_pd):
    out = batch.approx_distinct_ids(spark, odd).toPandas().set_index("delivery_partner")
    exact = clean_pd.groupby("delivery_partner").agg(rows=("delivery_id", "size"), ids=("delivery_id", "nunique"))
    assert set(out.index) == set(exact.index)
    for partner, row in exact.iterrows():
        got = out.loc[partner]
        assert got["deliveries"] == row["rows"]
        assert abs(got["approx_ids"] - row["ids"]) <= 0.05 * max(row["ids"], 1)
        assert got["approx_surplus"] == got["deliveries"] - got["approx_ids"]


def test_trend_matches_least_squares(spark, odd, clean_pd):
    out = batch.cost_distance_trend(spark, odd).toPandas().set_index("delivery_mode")
    for mode, g in clean_pd.groupby("delivery_mode"):
        g = g.dropna(subset=["distance_km", "delivery_cost"])
        row = out.loc[mode]
        assert row["points"] == len(g)
        if len(g) >= 2 and g["distance_km"].var(ddof=0) > 0:
            slope, intercept = np.polyfit(g["distance_km"], g["delivery_cost"], 1)
            assert math.isclose(row["slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(row["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-6)


def key(df):
    return sorted(map(tuple, df.astype(str).to_numpy()))


def test_sample_is_exact_size_contained_and_repeatable(spark, odd):
    features = feature_rows(spark, odd)
    cols = ["distance_km", "delivery_cost", "delivery_mode"]
    a = stats.seeded_sample(features, cols).toPandas()
    b = stats.seeded_sample(features.repartition(7), cols).toPandas()
    assert len(a) == min(2000, features.count())
    assert key(a) == key(b)
    population = pd.Series(map(tuple, features.select(*cols).toPandas().astype(str).to_numpy())).value_counts()
    drawn = pd.Series(map(tuple, a.astype(str).to_numpy())).value_counts()
    assert all(population.get(k, 0) >= v for k, v in drawn.items())
    c = stats.seeded_sample(features, cols, seed=7).toPandas()
    assert key(a) != key(c)


def test_sample_of_small_input_is_everything(spark):
    # Three made-up rows.
    df = spark.createDataFrame([(1.0, 2.0, "express"), (3.0, 4.0, "standard"), (3.0, 4.0, "standard")],
                               "distance_km double, delivery_cost double, delivery_mode string")
    assert stats.seeded_sample(df, df.columns).count() == 3


def test_anomaly_flags_match_brute_force(spark, odd):
    features = feature_rows(spark, odd)
    out = anomaly.cost_anomaly_flags(features).toPandas()
    assert len(out) == features.count()
    fences = anomaly.peer_fences(features).toPandas()
    keyed = {tuple(r[k] for k in anomaly.PEER_KEYS): r["_cpk"] for _, r in fences.iterrows()}
    for _, r in out.sample(200, random_state=1).iterrows():
        q = keyed[tuple(r[k] for k in anomaly.PEER_KEYS)]
        x = r["cost_per_km"]
        if x is None or (isinstance(x, float) and math.isnan(x)) or q is None:
            assert not r["is_cost_anomaly"]
            continue
        iqr = q[2] - q[0]
        expected = x < q[0] - 3 * iqr or x > q[2] + 3 * iqr
        assert bool(r["is_cost_anomaly"]) == expected
