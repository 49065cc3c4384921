"""Generation: exact quotas, pool membership, determinism and distributions."""

from __future__ import annotations

import dataclasses
import math

import pytest
from pyspark.sql import functions as F

from skewlog.functions.draws import hash52
from skewlog.operators.sampling import plan_tiers


@pytest.mark.parametrize(
    "rows,share,expected",
    [
        (40, "0.9", (4, 36, 36)), (10000, "0.9", (1000, 9000, 9000)), (10000, "0.8", (2000, 8000, 8000)),
        (10000, "0.7", (1000, 9000, 7000)), (5, "0.9", (1, 4, 4)), (10000, "0.07", (100, 9900, 700)),
        (100, "0.29", (1, 99, 29)), (100, "1.0", (100, 0, 100)), (100, "0.0", (100, 1, 0)),
    ],
)
def test_tier_sizes(rows, share, expected):
    plan = plan_tiers(rows, share)
    assert (plan.k_hot, plan.k_cold, plan.hot_rows) == expected


def test_hash_draws_have_documented_values(spark):
    df = spark.range(3).select(hash52(42, "seg", F.col("id")).alias("h"))
    assert [r.h for r in df.orderBy("id").collect()] == [1291681525867817, 1274722112519382, 2848079607381137]
