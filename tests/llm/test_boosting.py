"""Tests for boosted trees and isotonic calibration."""

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm.boosting import fit_isotonic, fit_trees
from tests.llm.corpus import table


def test_trees_learn_feature_interaction_and_sql_scores_match_numpy(spark):
    features = np.random.default_rng(0).normal(size=(1500, 2))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > -0.2)).astype(float)
    model = fit_trees(features[:1000], labels[:1000])
    predicted = model.predict(features[1000:])
    assert np.mean((predicted > 0.5) == labels[1000:]) > 0.95
    scored_df = table(
        spark, features[1000:].tolist(), a=pa.float64(), b=pa.float64()
    ).select(model.probability(["a", "b"]))
    assert [value for (value,) in scored_df.collect()] == pytest.approx(predicted)


def test_isotonic_calibration_pools_adjacent_violators_and_ties(spark):
    calibration = fit_isotonic(
        np.array([0.1, 0.2, 0.3, 0.3, 0.5]), np.array([0, 1, 0, 0, 1.0])
    )
    scores_df = table(
        spark, [(0.0,), (0.15,), (0.25,), (0.4,), (0.9,)], raw=pa.float64()
    )
    calibrated = [
        value for (value,) in scores_df.select(calibration.probability("raw")).collect()
    ]
    assert calibrated == pytest.approx([0, 1 / 6, 1 / 3, 2 / 3, 1])
