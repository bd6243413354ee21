"""Model fits against a direct least-squares solution and tree-model sanity checks."""

import numpy as np
import pytest
from lakhwise.operators import features as feat
from lakhwise.operators.features import FeatureSpec, Preprocessing
from lakhwise.plans.common import features

SPEC = FeatureSpec()


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    ft = features(spark, small_dir).cache()
    train = feat.training_rows(ft)
    return ft, train, Preprocessing.fit(train, SPEC)


def test_target_cannot_be_an_input():
    with pytest.raises(ValueError):
        FeatureSpec(numeric=["Selling_Price", "Owner"])
