"""Exploration views: the health map is the stratified sample placed on the full projection."""

from __future__ import annotations

import pytest

from wearline.plans import fleet, learning


def test_health_map_is_sample_on_full_projection(spark, small_dir):
    hmap = {(r["row_id"], r["spec_rank"]): r for r in learning.fleet_health_map(spark, small_dir).collect()}
    sample = {(r["readout_id"], r["spec_rank"]): r["health"]
              for r in fleet.stratified_sample(spark, small_dir).collect()}
    assert set(hmap) == set(sample)
    assert all(hmap[k]["health"] == h for k, h in sample.items())
    full = {(r["readout_id"], r["spec_rank"]): r for r in learning.project_pca(spark, small_dir).collect()}
    for k, r in hmap.items():
        assert r["x"] == pytest.approx(full[k]["pc1"], abs=1e-6)
        assert r["y"] == pytest.approx(full[k]["pc2"], abs=1e-6)
