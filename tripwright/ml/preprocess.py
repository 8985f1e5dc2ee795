"""Preprocessing for the duration model as MLlib pipeline stages.

``TripImputer`` fits, on the rows it is given, the median, mean and
population deviation of each numeric input and the mode and sorted levels of
each categorical input. Its model fills gaps and standardises the numeric
inputs with column expressions, and turns each categorical value into its
level's slot, with unseen values sent to one extra slot. MLlib's
``OneHotEncoder`` then drops that extra slot (``dropLast``), so an unseen
value encodes as all zeros, and ``VectorAssembler`` lays out the numeric
block followed by one block per categorical input.

``raw_feature_pipeline`` is the other choice: the inputs keep their own values,
and categorical ones are only marked as such for trees.

MLlib's own ``Imputer`` does not interpolate medians and its
``StandardScaler`` uses the sample deviation, so neither is used here.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.ml import features as feats
from tripwright.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


# Trees keep statistics for every value of a categorical input up to its largest one.
LARGEST_CATEGORY = 1000


class _ImputerParams(Params):
    numericCols = Param(
        Params._dummy(), "numericCols", "numeric inputs", typeConverter=TypeConverters.toListString
    )
    categoricalCols = Param(
        Params._dummy(), "categoricalCols", "categorical inputs", typeConverter=TypeConverters.toListString
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numericCols=list(NUMERIC_FEATURES), categoricalCols=list(CATEGORICAL_FEATURES))

    def getNumericCols(self) -> list[str]:
        return self.getOrDefault(self.numericCols)

    def getCategoricalCols(self) -> list[str]:
        return self.getOrDefault(self.categoricalCols)


def scaled_name(c: str) -> str:
    return f"{c}_scaled"


def slot_name(c: str) -> str:
    return f"{c}_slot"


def onehot_name(c: str) -> str:
    return f"{c}_onehot"


class TripImputer(Estimator, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits fill values, scaling and category levels on the given rows."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "TripImputerModel":
        num, cat = self.getNumericCols(), self.getCategoricalCols()
        numeric = {
            r["column"]: {k: r[k] for k in ("median", "mean", "scale")} for r in feats.numeric_statistics(dataset, num).collect()
        }
        frequencies: dict[str, dict[int, int]] = {c: {} for c in cat}
        for r in feats.value_frequencies(dataset, cat).collect():  # one row per category level
            frequencies[r["column"]][r["value"]] = r["frequency"]
        categorical = {
            c: {
                "mode": min(n, key=lambda v: (-n[v], v), default=None),
                "levels": sorted(n),
                "frequencies": [n[v] for v in sorted(n)],
                "rows": sum(n.values()),
            }
            for c, n in frequencies.items()
        }
        stats = {"numeric": numeric, "categorical": categorical}
        return self._copyValues(self._model(num, cat, json.dumps(stats)))

    def _model(self, num: list[str], cat: list[str], stats: str) -> "TripImputerModel":
        return TripImputerModel(numericCols=num, categoricalCols=cat, stats=stats)


class TripImputerModel(Model, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fills, standardises and maps categories to slots with fitted values."""

    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, stats=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.fitted()
        out = []
        for c in self.getNumericCols():
            s = st["numeric"][c]
            filled = F.coalesce(F.col(c).cast("double"), F.lit(s["median"]).cast("double"))
            out.append(((filled - F.lit(s["mean"])) / F.lit(s["scale"])).alias(scaled_name(c)))
        for c in self.getCategoricalCols():
            s = st["categorical"][c]
            levels = s["levels"]
            n = len(levels)
            lookup = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))]) if n else None
            value = F.coalesce(F.col(c).cast("int"), F.lit(s["mode"]).cast("int"))
            slot = F.try_element_at(lookup, value) if n else F.lit(None)
            slot = F.coalesce(slot, F.lit(n)).cast("double")
            meta = {"ml_attr": {"type": "nominal", "num_vals": n + 1, "name": slot_name(c)}}
            out.append(slot.alias(slot_name(c), metadata=meta))
        return dataset.select("*", *out)


def raw_name(c: str) -> str:
    return f"{c}_raw"


class RawInputs(TripImputer):
    """Fits fill values and the range of each categorical input, which keep their own values."""

    def _model(self, num: list[str], cat: list[str], stats: str) -> "RawInputsModel":
        return RawInputsModel(numericCols=num, categoricalCols=cat, stats=stats)


class RawInputsModel(TripImputerModel):
    """Fills gaps, and marks categorical inputs so that trees split them by sets of values.

    A value that training never saw and that lies outside its range becomes the
    first number above it, which all such values share. Trees can't split an input
    by sets if it has more values than there are training rows; it is then split
    by size.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.fitted()
        out = []
        for c in self.getNumericCols():
            out.append(F.coalesce(F.col(c).cast("double"), F.lit(st["numeric"][c]["median"]), F.lit(0.0)).alias(raw_name(c)))
        for c in self.getCategoricalCols():
            s = st["categorical"][c]
            top = max((v for v in s["levels"] if 0 <= v < LARGEST_CATEGORY), default=0)
            value = F.coalesce(F.col(c).cast("int"), F.lit(s["mode"]).cast("int"))
            known = F.when(value.between(0, top), value).otherwise(top + 1).cast("double")
            kind = {"type": "nominal", "num_vals": top + 2} if s["rows"] >= top + 2 else {"type": "numeric"}
            meta = {"ml_attr": {**kind, "name": raw_name(c)}}
            out.append(known.alias(raw_name(c), metadata=meta))
        return dataset.select("*", *out)


def raw_feature_pipeline(num: list[str] | None = None, cat: list[str] | None = None, output: str = "features") -> Pipeline:
    """The model's inputs with their own values, ready to fit."""
    num = num or list(NUMERIC_FEATURES)
    cat = cat or list(CATEGORICAL_FEATURES)
    inputs = [raw_name(c) for c in [*num, *cat]]
    return Pipeline(stages=[RawInputs(numericCols=num, categoricalCols=cat), VectorAssembler(inputCols=inputs, outputCol=output)])


def feature_pipeline(num: list[str] | None = None, cat: list[str] | None = None, output: str = "features") -> Pipeline:
    """Imputer, one-hot encoder and assembler, ready to fit."""
    num = num or list(NUMERIC_FEATURES)
    cat = cat or list(CATEGORICAL_FEATURES)
    return Pipeline(
        stages=[
            TripImputer(numericCols=num, categoricalCols=cat),
            OneHotEncoder(
                inputCols=[slot_name(c) for c in cat],
                outputCols=[onehot_name(c) for c in cat],
                dropLast=True,
                handleInvalid="error",
            ),
            VectorAssembler(
                inputCols=[scaled_name(c) for c in num] + [onehot_name(c) for c in cat],
                outputCol=output,
            ),
        ]
    )


def frequent_inputs(encoded: PipelineModel, n_rows: int, least: float) -> list[int]:
    """Places in the feature vector that can part the ``n_rows`` fitted rows into two sets of at least ``least`` rows.

    These are all numeric inputs, and the levels that neither too few rows have
    nor all but too few.
    """
    imputer = encoded.stages[0]
    places = list(range(len(imputer.getNumericCols())))
    start = len(places)
    for column in imputer.getCategoricalCols():
        s = imputer.fitted()["categorical"][column]
        for slot, (level, n) in enumerate(zip(s["levels"], s["frequencies"])):
            held = n + (n_rows - s["rows"]) * (level == s["mode"])  # gaps are filled with the mode
            if min(held, n_rows - held) >= least:
                places.append(start + slot)
        start += len(s["levels"])
    return places


def fit_features(df: DataFrame) -> PipelineModel:
    """Fit the preprocessing on ``df``."""
    return feature_pipeline().fit(df)
