"""Dealer segments: every profiled dealer gets the segment of its nearest centre."""

from __future__ import annotations

import math

import pytest

from dealerlens.plans.segments import dealer_profiles, dealer_segments, segment_centres
from dealerlens.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_segments_assign_nearest_centre_and_repeat(spark, folder, request):
    t = load_tables(spark, request.getfixturevalue(folder))
    rows = dealer_segments(t, k=3, seed=5).collect()
    profiled = {r.dealernumber for r in dealer_profiles(t).collect()}
    assert {r.dealernumber for r in rows} == profiled and len(rows) == len(profiled)
    centres = segment_centres(t, k=3, seed=5)
    for r in rows:
        d = [math.dist(r.scaled, c) for c in centres]
        assert d[r.segment] <= min(d) + 1e-9
        assert all(math.isfinite(x) for x in (r.level, r.seasonality, r.tire_share))
        assert 0 <= r.tire_share <= 1
    again = {(r.dealernumber, r.segment) for r in dealer_segments(t, k=3, seed=5).collect()}
    assert again == {(r.dealernumber, r.segment) for r in rows}
    assert len({r.segment for r in rows}) > 1
