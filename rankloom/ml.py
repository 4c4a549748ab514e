"""``pyspark.ml`` wrappers for the rankers and NDCG, for use in Spark ML pipelines and hyperparameter tuning.

Spark's validators split rows at random, which would spread a query's rows across folds. Give ``CrossValidator`` a
``foldCol`` that is derived from the query instead.
"""

from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from rankloom.models.boosting import BoostingSettings, fit_boosted_ranker
from rankloom.models.descent import NetworkSettings
from rankloom.models.network import Network
from rankloom.models.neural import fit_network
from rankloom.models.ranking_set import RankingSet
from rankloom.models.storage import load_model, store_model
from rankloom.models.trees import TreeEnsemble
from rankloom.operators.ndcg import DEFAULT_CUTOFF, mean_ndcg
from rankloom.schema import ListColumns
from rankloom.sources.store import Workspace


class _HasListParams(HasLabelCol, HasPredictionCol):
    """Mixin for the params that group and order rows into per-query lists."""

    queryCol = Param(
        Params._dummy(),
        "queryCol",
        "column that names a row's list",
        TypeConverters.toString,
    )
    orderCol = Param(
        Params._dummy(),
        "orderCol",
        "input order, unique within a list",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(queryCol=ListColumns.query, orderCol=ListColumns.order)

    def _list_columns(self) -> ListColumns:
        return ListColumns(
            self.getOrDefault(self.queryCol),
            self.getOrDefault(self.orderCol),
            self.getLabelCol(),
        )


class Ranker(Estimator, HasInputCols, _HasListParams):
    """Fits boosted trees or a neural network on the numeric ``inputCols``, depending on the type of ``settings``."""

    settings = Param(
        Params._dummy(), "settings", "a BoostingSettings or a NetworkSettings"
    )
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "inputs that trees take as categories",
        TypeConverters.toListString,
    )

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(settings=BoostingSettings(), categoricalCols=[])
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "RankerModel":
        columns = replace(self._list_columns(), features="_features")
        settings = self.getOrDefault(self.settings)
        ranking_set = RankingSet.from_columns(
            dataset,
            columns,
            self.getInputCols(),
            self.getOrDefault(self.categoricalCols),
        )
        fit_fn = (
            fit_network if isinstance(settings, NetworkSettings) else fit_boosted_ranker
        )
        return self._copyValues(RankerModel(fit_fn(ranking_set, settings).model))


class RankerModel(Model, HasPredictionCol, MLWritable, MLReadable):
    """Adds a prediction column with the fitted ``ranker``'s score. The input must contain its feature columns."""

    def __init__(self, ranker: TreeEnsemble | Network) -> None:
        super().__init__()
        self.ranker = ranker

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.ranker.score())

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        store_model(self.instance.ranker, Workspace(self.sparkSession, path))


class _ModelReader(MLReader):
    def load(self, path: str) -> RankerModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = RankerModel(load_model(Workspace(self.sparkSession, path)))._resetUid(
            metadata["uid"]
        )
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class NdcgEvaluator(Evaluator, _HasListParams):
    """Computes the mean NDCG at ``k`` over all lists. A list with no relevant rows scores 0."""

    k = Param(
        Params._dummy(),
        "k",
        "rank at which lists are cut, or 0 for no cut",
        TypeConverters.toInt,
    )

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(k=DEFAULT_CUTOFF)
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        metrics_df = mean_ndcg(
            dataset,
            self._list_columns(),
            k=self.getOrDefault(self.k),
            score=self.getPredictionCol(),
        )
        return metrics_df.first().mean_ndcg
