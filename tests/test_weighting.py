"""Panel weights: both mixes are met, or there are none."""

from __future__ import annotations

import numpy as np
import pytest

from demolens.plans.weighting import member_weights, rake, weight_panel
from tests.conftest import data_dir
from tests.helpers import write_tables

MEMBERS = [(1, "f", "18", "us"), (2, "f", "18", "us"), (3, "f", "18", "ca"), (4, "m", "25", "us"), (5, "m", "25", "ca"), (6, "m", "65", "us"), (7, "f", "18", "fr")]


def test_weights_meet_both_mixes(spark):
    members = spark.createDataFrame(MEMBERS, "uid long, gender string, bracket string, country string")
    mix = {("f", "18"): 0.3, ("m", "25"): 0.3, ("m", "65"): 0.0, ("f", "65"): 0.4}
    got = {r.uid: r.weight for r in member_weights(members, mix, {"us": 30, "ca": 10, "gb": 5}).collect()}
    assert set(got) == {1, 2, 3, 4, 5}  # the others belong to groups without a share
    assert sum(got.values()) == pytest.approx(5)
    assert got[1] + got[2] + got[3] == pytest.approx(2.5)
    assert got[3] + got[5] == pytest.approx(5 / 4)
    assert got[1] * got[5] == pytest.approx(got[3] * got[4])  # a factor per group and one per country
    assert member_weights(members, {}, {}).count() == 0


@pytest.mark.parametrize(
    "members, rows, columns, possible",
    [
        ([[1, 0], [0, 1]], [0.5, 0.5], [0.5, 0.5], True),
        ([[1, 0], [0, 1]], [0.4, 0.6], [0.5, 0.5], False),
        ([[1, 0], [1, 1]], [0.4, 0.6], [0.5, 0.5], True),
        ([[1, 0], [1, 1]], [0.5, 0.5], [0.5, 0.5], False),  # would need a weight of 0
        ([[1, 0], [1, 1]], [0.6, 0.4], [0.5, 0.5], False),
        ([[3]], [1.0], [1.0], True),
    ],
)
def test_weights_exist_or_not(members, rows, columns, possible):
    table = np.array(members, float)
    weights = rake(table, np.array(rows), np.array(columns))
    assert (weights is not None) == possible
    if possible:
        assert np.allclose((weights * table).sum(axis=1) / table.sum(), rows) and (weights[table > 0] > 0).all()


def test_without_the_population_segment_there_are_no_weights(spark):
    assert weight_panel(spark, write_tables(spark)).collect() == []
    rows = weight_panel(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len({r.uid for r in rows}) > 1000 and sum(r.weight for r in rows) == pytest.approx(len(rows))
