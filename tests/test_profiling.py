import pandas as pd
import pytest

from backhaul.features import sets, tables
from backhaul.plans.features.columns import feature_label_correlations
from backhaul.sources.tables import read_history
from tests.support import collect_by_key, collect_records


def test_feature_correlations_match_pandas(spark, odd_shop):
    actual = collect_by_key(feature_label_correlations(spark, odd_shop), "feature")
    features_df = tables.with_baseline_features(
        read_history(spark, odd_shop)
    ).selectExpr(*actual, "is_returned")
    expected = (
        pd.DataFrame(collect_records(features_df)).astype(float).corr()["is_returned"]
    )

    assert set(sets.BASELINE_HISTORY) <= set(actual)
    assert {name: row["correlation"] for name, row in actual.items()} == pytest.approx(
        expected[list(actual)].to_dict()
    )
