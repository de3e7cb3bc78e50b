"""Spark ML stages that wrap the emulator, for use with ``Pipeline``, parameter grids and similar tools."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spectraloom.emulator.network import Emulator
from spectraloom.emulator.scoring import score
from spectraloom.emulator.store import load_emulator, save_emulators
from spectraloom.emulator.training import FULL_RECIPE, Phase, Recipe, fit_emulator
from spectraloom.layout import MODEL_INPUTS
from spectraloom.runtime import materialize
from spectraloom.sources.tables import Folder

_SAVED_NAME = "model"


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_emulators(
            Folder(self.sparkSession, path), {_SAVED_NAME: self.instance.emulator}
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> "EmulatorModel":
        model = super().load(path)
        model.emulator = load_emulator(Folder(self.sparkSession, path), _SAVED_NAME)
        return model


class EmulatorModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds an emulator's log predictions as ``predictionCol``."""

    def __init__(
        self, emulator: Emulator | None = None, predictionCol: str = "log_pred"
    ):
        super().__init__()
        self.emulator = emulator
        self._set(predictionCol=predictionCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score(
            dataset,
            self.emulator,
            {self.getPredictionCol(): "log_pred"},
            keep_truth=True,
        )

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class EmulatorRegressor(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits a dense network to predict ``labelCol`` from ``inputCols``. Labels must be finite, equal-length arrays."""

    kind = Param(
        Params._dummy(),
        "kind",
        "the kind of spectrum that is predicted",
        TypeConverters.toString,
    )
    keyCols = Param(
        Params._dummy(),
        "keyCols",
        "the columns that identify a row",
        TypeConverters.toListString,
    )
    hiddenUnits = Param(
        Params._dummy(),
        "hiddenUnits",
        "the size of each hidden layer",
        TypeConverters.toListInt,
    )
    phases = Param(
        Params._dummy(),
        "phases",
        "the fields of a Phase, for each phase",
        TypeConverters.toList,
    )
    replicas = Param(
        Params._dummy(),
        "replicas",
        "the most tasks that share a batch",
        TypeConverters.toInt,
    )
    refitLastLayer = Param(
        Params._dummy(),
        "refitLastLayer",
        "end phases with a ridge fit",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            inputCols=list(MODEL_INPUTS),
            labelCol="log_values",
            predictionCol="log_pred",
        )
        self._setDefault(kind="linear", keyCols=["row_id"], seed=FULL_RECIPE.seed)
        self._setDefault(
            hiddenUnits=FULL_RECIPE.hidden_units, phases=FULL_RECIPE.phases
        )
        self._setDefault(
            replicas=FULL_RECIPE.replicas, refitLastLayer=FULL_RECIPE.refit_last_layer
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> EmulatorModel:
        key_cols = self.getOrDefault("keyCols")
        input_cols = self.getInputCols()
        phases = tuple(Phase(*phase) for phase in self.getOrDefault("phases"))
        options = map(self.getOrDefault, ["seed", "replicas", "refitLastLayer"])
        recipe = Recipe(tuple(self.getOrDefault("hiddenUnits")), phases, *options)
        columns = dict.fromkeys([*key_cols, *input_cols])
        examples = materialize(
            dataset.select(*columns, col(self.getLabelCol()).alias("log_values"))
        )
        trained = fit_emulator(
            examples, self.getOrDefault("kind"), recipe, key_cols, input_cols
        )
        if trained is None:
            raise ValueError("training needs at least two rows")
        return EmulatorModel(trained.emulator, self.getPredictionCol())
