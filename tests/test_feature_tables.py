import numpy as np
import pytest

from backhaul.features import sets, versions
from backhaul.operators.splits import split_by_id
from backhaul.roles import unsafe_inputs

ORDER_TIME_FEATURE_SETS = [
    sets.MAIN,
    sets.SAFE_ROLLING,
    sets.SAFE_COMPACT,
    sets.BASELINE,
    sets.MULTI_KEY,
    sets.MULTI_KEY_COMPACT,
    sets.REBALANCED,
    *sets.EXPERIMENTS.values(),
]


@pytest.mark.parametrize("features", ORDER_TIME_FEATURE_SETS)
def test_order_time_feature_sets_have_no_unsafe_inputs(features):
    assert unsafe_inputs(features) == []


def test_rejects_leaky_features_unless_declared_late():
    with pytest.raises(ValueError, match="refund_amount, customer_name"):
        versions.BASELINE.plus(["age", "refund_amount", "customer_name"])
    assert "delay_days" in versions.BASELINE.plus(late=["delay_days"]).columns


def test_split_by_id_assigns_80_percent_to_train(spark):
    splits_df = (
        spark.range(20_000)
        .selectExpr("concat('ORD', id) AS order_id")
        .selectExpr(f"{split_by_id()} AS side")
    )
    assert splits_df.filter("side = 'train'").count() == pytest.approx(16_000, abs=250)
