"""Encode a feature table as numeric vectors for model training and scoring."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.sql import is_in, literal, recode, with_sql_columns
from backhaul.operators.encoders import (
    MISSING,
    SMOOTHING,
    ColumnScale,
    Scaler,
    with_codes,
)
from backhaul.operators.neighbour_index import close_neighbours
from backhaul.operators.resampling import smote_oversample
from backhaul.operators.running import with_row_number
from backhaul.operators.segments import level_counts, overall_return_rate
from backhaul.roles import LABEL
from backhaul.runtime import (
    checkpoint,
    run_concurrently,
    fits_broadcast,
    create_local_df,
)
from backhaul.sources.store import Store

_LEVELS_SCHEMA = "column_name string, value string, number int, rate double"
# Up to this many levels in total are inlined as map literals, which is faster than a join per column.
_MAX_INLINED_LEVELS = 2_048


@dataclass(frozen=True)
class FeatureEncoder:
    """Imputation, scaling and categorical encoding fitted on training data.

    Numeric columns are median-imputed and standardized into the dense array ``point``. With ``text="target"``, each
    category's standardized, smoothed return rate is appended to it. With ``text="one_hot"``, the encoding is sparse:
    ``slots`` holds the feature index of each categorical column's indicator, or -1 for a value unseen in training.

    ``levels`` is a lookup table of every training category, however rare. ``sizes`` holds each column's cardinality.
    """

    scales: dict[str, ColumnScale]
    sizes: dict[str, int]
    levels: DataFrame
    text: str = "target"

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], text: str = "target"
    ) -> "FeatureEncoder":
        """Fit the encoder on ``train_df`` only."""
        dtypes = dict(train_df.dtypes)
        categorical_cols = [name for name in features if dtypes[name] == "string"]
        scaler, (sizes, levels_df) = run_concurrently(
            train_df.sparkSession,
            lambda: Scaler.fit(
                train_df, [name for name in features if name not in categorical_cols]
            ),
            lambda: _learn_levels(train_df, categorical_cols),
        )
        return cls(scaler.scales, sizes, levels_df, text)

    @property
    def features(self) -> list[str]:
        """The encoder's input columns."""
        return [*self.scales, *self.sizes]

    @property
    def indicators(self) -> dict[str, int]:
        """The number of indicators for each one-hot encoded column."""
        return self.sizes if self.text == "one_hot" else {}

    @property
    def measures(self) -> list[str]:
        """The columns encoded as dense features in ``point``."""
        return [name for name in self.features if name not in self.indicators]

    @property
    def width(self) -> int:
        """The number of encoded features: the dense features followed by the indicators."""
        return len(self.measures) + sum(self.indicators.values())

    def place_columns(self) -> list[str]:
        """Return the source column of each encoded feature."""
        return self.measures + [
            name for name, size in self.indicators.items() for _ in range(size)
        ]

    def place_names(self) -> list[str]:
        """Return the encoded feature names for reports. This collects one value per model weight to the driver."""
        values = {
            (row.column_name, row.number): row.value
            for row in self._indicator_levels().collect()
        }
        indicator_names = [
            f"{name}={values[name, i]}"
            for name, size in self.indicators.items()
            for i in range(size)
        ]
        return self.measures + indicator_names

    def only(self, features: Collection[str]) -> "FeatureEncoder":
        """Return a copy of the encoder restricted to the given input columns."""
        scales = {
            name: scale for name, scale in self.scales.items() if name in features
        }
        return replace(
            self,
            scales=scales,
            sizes={name: size for name, size in self.sizes.items() if name in features},
        )

    def only_places(self, feature_indices: Collection[int]) -> "FeatureEncoder":
        """Return a copy of the encoder restricted to a small set of encoded features."""
        columns = self.place_columns()
        selected_cols = [columns[i] for i in feature_indices]
        if not self.indicators:
            return self.only(selected_cols)
        selected_df = self.levels.filter(
            is_in(
                f"{recode('column_name', self._first_places())} + number",
                feature_indices,
            )
        )
        ranked_df = with_row_number(
            selected_df, ["number"], "rank", ["column_name"], len(selected_cols)
        )
        levels_df = checkpoint(
            with_sql_columns(ranked_df, {"number": "int(rank - 1)"}).drop("rank")
        )
        return replace(
            self,
            sizes={name: selected_cols.count(name) for name in self.sizes},
            levels=levels_df,
        ).only(selected_cols)

    def without_first_levels(self) -> "FeatureEncoder":
        """Return a copy that drops each one-hot column's first indicator, which is implied by the others."""
        levels_df = with_sql_columns(
            self.levels.filter("number > 0"), {"number": "number - 1"}
        )
        return replace(
            self,
            sizes={name: max(size - 1, 0) for name, size in self.sizes.items()},
            levels=levels_df,
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``point`` and ``slots`` columns. ``df`` must have an ``order_id`` column."""
        numeric_sql = ", ".join(
            scale.standardized(name) for name, scale in self.scales.items()
        )
        rates_sql = ", ".join(
            f"coalesce(_{name}, 0D)"
            for name in self.sizes
            if name not in self.indicators
        )
        slots_sql = ", ".join(
            f"coalesce({offset} + _{name}, -1)"
            for name, offset in self._first_places().items()
        )
        # Pack the numeric features into one array before the joins to keep the generated code short.
        scaled_df = with_sql_columns(
            df, {"point": f"CAST(array({numeric_sql}) AS array<double>)"}
        )
        if self._inlined_codes is None:
            encoded_df = with_codes(
                scaled_df, self.levels, list(self.sizes), MISSING, self._code
            )
        else:
            encoded_df = with_sql_columns(scaled_df, self._inlined_codes)
        return encoded_df.selectExpr(
            *df.columns,
            f"point || array({rates_sql}) AS point",
            f"CAST(array({slots_sql}) AS array<int>) AS slots",
        )

    def with_vector(self, points_df: DataFrame, output_col: str) -> DataFrame:
        """Assemble ``point`` and ``slots`` into one ``pyspark.ml`` vector, which is sparse when that is smaller."""
        sizes = {f"_slot{i}": size for i, size in enumerate(self.indicators.values())}
        if not any(sizes.values()):
            return points_df.withColumn(output_col, array_to_vector("point"))
        # Size metadata avoids a scan in both stages. Values without an indicator map to the last level, which is dropped.
        dense_col = array_to_vector("point").alias(
            "_measures", metadata={"ml_attr": {"num_attrs": len(self.measures)}}
        )
        index_cols = {
            name: F.expr(
                f"double(IF(slots[{i}] < 0, {size}, slots[{i}] - {offset}))"
            ).alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            )
            for i, ((name, size), offset) in enumerate(
                zip(sizes.items(), self._first_places().values())
            )
            if size
        }
        indexed_df = points_df.select("*", dense_col, *index_cols.values())
        one_hot_cols = [f"{name}_marks" for name in index_cols]
        encoded_df = (
            OneHotEncoder(inputCols=list(index_cols), outputCols=one_hot_cols)
            .fit(indexed_df)
            .transform(indexed_df)
        )
        assembled_df = VectorAssembler(
            inputCols=["_measures", *one_hot_cols], outputCol=output_col
        ).transform(encoded_df)
        return assembled_df.select(*points_df.columns, output_col).withMetadata(
            output_col, {"ml_attr": {"num_attrs": self.width}}
        )

    def points(self, df: DataFrame) -> DataFrame:
        """Encode ``df`` and return only ``order_id``, the label, ``point`` and ``slots``."""
        return self.encode(df.select("order_id", LABEL, *self.features)).select(
            "order_id", LABEL, "point", "slots"
        )

    def balanced_points(self, train_df: DataFrame, seed: int) -> DataFrame:
        """Encode ``train_df`` and balance the classes with SMOTE, flagging the added rows as ``is_synthetic``.

        The neighbor search uses all encoded features. Only continuous features are interpolated, since a fractional
        count or flag would let a tree identify synthetic rows. A synthetic row keeps its base row's ``order_id``.
        """
        points_df = checkpoint(self.points(train_df))
        continuous_indices = [
            i for i, scale in enumerate(self.scales.values()) if not scale.is_whole
        ]
        synthetic_df = smote_oversample(
            points_df, close_neighbours, continuous_indices, seed
        )
        original_df = points_df.selectExpr("*", "false AS is_synthetic")
        return original_df.union(
            synthetic_df.selectExpr("base_id", LABEL, "point", "slots", "true")
        )

    def save(self, store: Store, name: str = "encoder") -> None:
        """Save the encoder as ``name``, overwriting any existing one."""
        scales = {column: asdict(scale) for column, scale in self.scales.items()}
        document = {"scales": scales, "sizes": self.sizes, "text": self.text}
        store.write(
            name,
            self.levels.filter(is_in("column_name", self.sizes)),
            document=document,
        )

    @classmethod
    def load(cls, store: Store, name: str = "encoder") -> "FeatureEncoder":
        """Load the encoder last saved as ``name``."""
        document = store.read_document(name)
        scales = {
            column: ColumnScale(**scale) for column, scale in document["scales"].items()
        }
        return cls(scales, document["sizes"], store.read(name), document["text"])

    @property
    def _code(self) -> str:
        return "number" if self.indicators else "rate"

    @cached_property
    def _inlined_codes(self) -> dict[str, str] | None:
        """SQL map lookups equivalent to the columns ``with_codes`` adds, or None unless the vocabulary is small."""
        if not 0 < sum(
            self.sizes.values()
        ) <= _MAX_INLINED_LEVELS or not fits_broadcast(self.levels):
            return None
        codes_by_column = {name: {} for name in self.sizes}
        code_type = dict(self.levels.dtypes)[self._code]
        for row in self.levels.filter(is_in("column_name", self.sizes)).collect():
            codes_by_column[row.column_name][row.value] = row[self._code]

        def to_array_literal(values: Collection, element_type: str) -> str:
            return f"from_json({literal(json.dumps(list(values)))}, 'array<{element_type}>')"

        return {
            f"_{name}": f"map_from_arrays({to_array_literal(codes, 'string')}, {to_array_literal(codes.values(), code_type)})"
            f"[coalesce({name}, '{MISSING}')]"
            for name, codes in codes_by_column.items()
        }

    def _first_places(self) -> dict[str, int]:
        return dict(
            zip(
                self.indicators,
                accumulate(self.indicators.values(), initial=len(self.measures)),
            )
        )

    def _indicator_levels(self) -> DataFrame:
        return self.levels.filter(is_in("column_name", self.indicators))


def _learn_levels(
    train_df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], DataFrame]:
    """Return each column's cardinality, and each level's index ``number`` and standardized, smoothed return ``rate``."""
    if not columns:
        return {}, create_local_df(train_df.sparkSession, [], _LEVELS_SCHEMA)
    value_exprs = {name: f"coalesce({name}, '{MISSING}')" for name in columns}
    counts_df = level_counts(train_df, value_exprs, {"returns": f"sum({LABEL})"})
    excess_rate_sql = f"(returns - frequency * {literal(overall_return_rate(train_df))}) / (frequency + {SMOOTHING})"
    counts_df = checkpoint(with_sql_columns(counts_df, {"excess": excess_rate_sql}))
    stddev = F.expr(
        "sqrt(sum(frequency * excess * excess) / sum(frequency)) AS deviation"
    )
    stats = (
        counts_df.groupBy("column_name")
        .agg(F.count("*").alias("size"), stddev)
        .collect()
    )

    sizes = dict.fromkeys(columns, 0) | {row.column_name: row.size for row in stats}
    scale_sql = recode(
        "column_name",
        {row.column_name: row.deviation for row in stats if row.deviation > 1e-12},
        1.0,
    )
    ranked_df = with_row_number(
        counts_df, ["value"], "rank", ["column_name"], sum(sizes.values())
    )
    levels_df = ranked_df.selectExpr(
        "column_name",
        "value",
        "int(rank - 1) AS number",
        f"excess / {scale_sql} AS rate",
    )
    return sizes, checkpoint(levels_df)
