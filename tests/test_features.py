"""Feature recipes against their reference SQL, plus laws of the fitted scalers."""

from __future__ import annotations

import numpy as np
import pytest

from compare import assert_same_rows
from conftest import duck_for
from wearline.plans import features as P
from wearline.plans import features_sql as S

CASES = [
    (P.features_ae, S.FEATURES_AE, None),
    (P.features_contrastive, S.FEATURES_CONTRASTIVE, None),
    (P.features_vae_keep, S.FEATURES_VAE_KEEP, None),
    (P.features_plain, S.FEATURES_PLAIN, None),
    (P.features_eda, S.FEATURES_EDA, None),
    (P.assemble_features, S.ASSEMBLE_FEATURES, None),
    (P.impute_mean, S.IMPUTE_MEAN, None),
    (P.impute_mean_by_state, S.IMPUTE_MEAN_BY_STATE, None),
    (P.encode_sorted_specs, S.ENCODE_SORTED_SPECS, None),
    (P.encode_first_seen, S.ENCODE_FIRST_SEEN, None),
    (P.scale_minmax, S.SCALE_MINMAX, None),
    (P.scale_standard, S.SCALE_STANDARD, None),
    (P.features_latent_view, S.FEATURES_LATENT_VIEW, None),
    (P.features_alarm, S.FEATURES_ALARM, None),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, cols):
    folder = request.getfixturevalue(which)
    con = duck_for(folder)
    assert_same_rows(job(spark, folder), con.sql(sql), cols, rel=2e-6, abs_tol=2e-6)


def test_plain_features_in_unit_interval(spark, small_dir):
    rows = np.array([r["features"] for r in P.features_plain(spark, small_dir).collect()])
    assert rows.min() >= 0.0 and rows.max() <= 1.0 + 1e-6


def test_eda_features_centered(spark, small_dir):
    rows = np.array([r["features"] for r in P.features_eda(spark, small_dir).collect()])
    assert np.allclose(rows.mean(axis=0), 0.0, atol=1e-9)
    sd = rows.std(axis=0)
    assert np.all((np.abs(sd - 1) < 1e-9) | (sd < 1e-12))


def test_vae_fails_on_unseen_category(spark, small_dir):
    with pytest.raises(Exception, match="unseen category"):
        P.features_vae(spark, small_dir, unseen="error").collect()
