"""Stored tables: a run becomes current only when complete; failures keep the previous version readable."""

from __future__ import annotations

import tempfile

import pytest
from marginledger.sources import external_hours as hours_source


def test_repeated_week_fails_the_hours_load(spark):
    # Made-up delivered hours for the test: the same week twice after trimming and lower-casing the segment.
    raw = spark.createDataFrame(
        [("2025", "1", "Core", "1.5"), ("2025", "1", " core ", "2"), ("1999", "1", "core", "1"), (None, "2", "x", "1")],
        "jaar string, week string, segment string, uren string",
    )
    with pytest.raises(hours_source.DuplicateWeekError):
        hours_source.checked_hours(raw)
    assert hours_source.dropped_rows(raw).count() == 2
