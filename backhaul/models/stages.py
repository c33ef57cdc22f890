"""The production preprocessor as a ``pyspark.ml`` stage, to be chained with any classifier and saved with it.

pipeline = Pipeline(stages=[TabularPreprocessor(), LogisticRegression(labelCol="is_returned")])
pipeline.fit(history_df).save(path)
scored_df = PipelineModel.load(path).transform(new_orders_df)
"""

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.operators.encoders import SMOOTHING, Scaler, TargetEncoder
from backhaul.roles import LABEL, unsafe_inputs
from backhaul.runtime import checkpoint
from backhaul.sources.store import Store


class _PreprocessorParams(
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "orders at the overall rate added to each text value",
        TypeConverters.toFloat,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol=LABEL, outputCol="features", smoothing=SMOOTHING)

    def getSmoothing(self) -> float:
        """Return the value of ``smoothing`` or its default."""
        return self.getOrDefault(self.smoothing)


class TabularPreprocessor(Estimator, _PreprocessorParams):
    """Fits smoothed target encoding for strings, median imputation for numerics and booleans, and standard scaling.

    ``inputCols`` defaults to every non-identifier column available at order time. Passing the label, a post-event
    column or an identifier raises ``ValueError`` on fit. The input must have an ``order_id`` column.
    """

    @keyword_only
    def __init__(
        self,
        *,
        inputCols=None,
        labelCol=LABEL,
        outputCol="features",
        smoothing=SMOOTHING,
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "TabularPreprocessorModel":
        excluded_cols = {*unsafe_inputs(dataset.columns), self.getLabelCol()}
        requested_cols = self.isSet(self.inputCols) and self.getInputCols()
        input_cols = requested_cols or [
            name for name in dataset.columns if name not in excluded_cols
        ]
        if unsafe_cols := sorted(excluded_cols.intersection(input_cols)):
            raise ValueError(f"Not safe to use at order time: {', '.join(unsafe_cols)}")

        train_df = dataset.select(
            "order_id", F.col(self.getLabelCol()).alias(LABEL), *input_cols
        )
        string_cols = [
            name
            for name, dtype in train_df.select(*input_cols).dtypes
            if dtype == "string"
        ]
        fitted_encoder = TargetEncoder.fit(train_df, string_cols, self.getSmoothing())
        encoder = TargetEncoder(
            string_cols, fitted_encoder.overall_rate, checkpoint(fitted_encoder.rates)
        )
        feature_cols = [
            f"{name}_enc" if name in string_cols else name for name in input_cols
        ]
        scaler = Scaler.fit(
            checkpoint(encoder.transform(train_df).select(*feature_cols)), feature_cols
        )
        return self._copyValues(TabularPreprocessorModel(encoder, scaler))._set(
            inputCols=input_cols
        )


class TabularPreprocessorModel(Model, _PreprocessorParams):
    """Adds a feature vector in ``inputCols`` order, with no missing values. The label column is not required."""

    def __init__(
        self, encoder: TargetEncoder | None = None, scaler: Scaler | None = None
    ):
        super().__init__()
        self.encoder, self.scaler = encoder, scaler

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = F.array(
            *[
                F.expr(scale.standardized(name))
                for name, scale in self.scaler.scales.items()
            ]
        )
        attrs = [{"idx": i, "name": name} for i, name in enumerate(self.getInputCols())]
        metadata = {"ml_attr": {"attrs": {"numeric": attrs}, "num_attrs": len(attrs)}}
        vector = array_to_vector(values).alias(self.getOutputCol(), metadata=metadata)
        return self.encoder.transform(dataset).select(*dataset.columns, vector)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params, the target encoding table and the scaler statistics."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with ``write``."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        model_store = Store(self.sparkSession, path)
        self.instance.encoder.save(model_store, "rates")
        self.instance.scaler.save(model_store, "scales")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> TabularPreprocessorModel:
        model = super().load(path)
        model_store = Store(self.sparkSession, path)
        model.encoder, model.scaler = TargetEncoder.load(
            model_store, "rates"
        ), Scaler.load(model_store, "scales")
        return model
