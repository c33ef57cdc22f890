"""Define, build and write the feature table for each model version."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from backhaul.features import sets, tables
from backhaul.functions.sql import with_sql_columns
from backhaul.operators.splits import stratified_parts
from backhaul.roles import DEFAULT_SEED, LABEL, ROW_IDS, SPLIT, unsafe_inputs
from backhaul.runtime import run_concurrently
from backhaul.sources.store import Store


@dataclass(frozen=True)
class FeatureVersion:
    """A transform that adds features to a wide order table, and the columns to select from its output.

    ``features`` must be available at order time and must not include identifiers. Experimental columns that only
    become available later must be listed in ``late``.
    """

    build: Callable[[DataFrame], DataFrame]
    features: tuple[str, ...]
    late: tuple[str, ...] = ()

    def __post_init__(self):
        if unsafe_columns := unsafe_inputs(self.features):
            raise ValueError(
                f"Not safe to use at order time: {', '.join(unsafe_columns)}"
            )

    @property
    def columns(self) -> list[str]:
        """The deduplicated ``features`` and ``late`` columns."""
        return list(dict.fromkeys(self.features + self.late))

    def plus(
        self, features: Sequence[str] = (), late: Sequence[str] = ()
    ) -> "FeatureVersion":
        """Return a copy that selects additional columns from the same transform."""
        return replace(
            self, features=(*self.features, *features), late=(*self.late, *late)
        )

    def write(self, features_df: DataFrame, store: Store) -> DataFrame:
        """Write the ``features`` table (ids, columns, label, any split) and ``used_features``, excluding ``late``."""
        split_columns = [SPLIT] if SPLIT in features_df.columns else []
        table = store.write(
            "features",
            features_df.selectExpr(*ROW_IDS, *self.columns, LABEL, *split_columns),
        )
        store.write_document(
            "used_features", [name for name in self.columns if name not in self.late]
        )
        return table

    def prepare(
        self,
        orders: DataFrame,
        store: Store,
        scheme: Mapping[str, int] | None = None,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Build and ``write`` the feature table, with a stratified ``dataset_split`` if ``scheme`` is given."""
        features_df, split_exprs = run_concurrently(
            store.spark,
            lambda: self.build(orders),
            lambda: stratified_parts(orders, {SPLIT: scheme}, seed) if scheme else {},
        )
        return self.write(with_sql_columns(features_df, split_exprs), store)


KNOWN_RETURN = FeatureVersion(tables.with_known_return_features, sets.MAIN)
SAFE_ROLLING = FeatureVersion(tables.with_safe_rolling_features, sets.SAFE_ROLLING)
ROW_EXCLUSIVE = FeatureVersion(tables.with_row_exclusive_features, sets.MAIN)
WAREHOUSE = FeatureVersion(tables.with_warehouse_features, sets.MAIN)
BASELINE = FeatureVersion(tables.with_baseline_features, sets.BASELINE)
PRIOR_RATES = FeatureVersion(tables.with_prior_rate_features, sets.REBALANCED)
MANY_KEY = FeatureVersion(tables.with_many_key_features, sets.MULTI_KEY)
