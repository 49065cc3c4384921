"""Behaviour chosen where a literal reading would be unusable."""

from __future__ import annotations

import pytest
from skewlog.operators.sampling import subtract_values


def test_subtract_keeps_surviving_repeats(spark):
    left = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, "c")], "line_id long, value string")
    right = spark.createDataFrame([(9, "b"), (10, "b")], "line_id long, value string")
    assert sorted(r.value for r in subtract_values(left, right).collect()) == ["a", "a", "c"]
