"""The class-balanced multinomial logistic meta-learner and a kappa evaluator.

The meta-learner minimises ``C * sum_i w_i * loss_i + 0.5 * ||W||^2`` with
balanced weights ``w = N / (K * n_class)``. MLlib's logistic regression
minimises ``(1 / sum w) * sum_i w_i * loss_i + regParam / 2 * ||W||^2``, so the
same solution needs ``regParam = 1 / (C * sum w)``, without standardisation.
Both the weights and ``sum w`` depend on the rows being fitted, so this small
estimator recomputes them in every fit, including each cross-validation fold.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.metrics import cohen_kappa

WEIGHT = "_balanced_weight"


class BalancedLogistic(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Multinomial logistic regression with balanced class weights; ``C`` is the inverse strength of the L2 penalty."""

    C = Param(Params._dummy(), "C", "inverse regularisation strength", typeConverter=TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "maximum iterations", typeConverter=TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "convergence tolerance", typeConverter=TypeConverters.toFloat)

    def __init__(self, C: float = 1.0, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction", maxIter: int = 1000, tol: float = 1e-9):
        super().__init__()
        self._setDefault(C=1.0, maxIter=1000, tol=1e-9)
        self._set(C=C, featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol,
                  maxIter=maxIter, tol=tol)

    def _fit(self, dataset: DataFrame):
        label = self.getLabelCol()
        counts = dataset.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).collect()
        total = sum(r["_n"] for r in counts)
        k = len(counts)
        weight_of = F.create_map(*[x for r in counts for x in (F.lit(r[label]), F.lit(total / (k * r["_n"])))])
        weighted = dataset.withColumn(WEIGHT, weight_of[F.col(label)]).persist()
        c = self.getOrDefault(self.C)
        lr = LogisticRegression(
            featuresCol=self.getFeaturesCol(), labelCol=label, predictionCol=self.getPredictionCol(),
            weightCol=WEIGHT, family="multinomial", regParam=1.0 / (c * total), elasticNetParam=0.0,
            standardization=False, maxIter=self.getOrDefault(self.maxIter), tol=self.getOrDefault(self.tol),
        )
        model = lr.fit(weighted)
        weighted.unpersist()
        return model


class KappaEvaluator(Evaluator, HasLabelCol, HasPredictionCol):
    """Unweighted Cohen's kappa of the prediction column; larger is better."""

    def __init__(self, labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self._set(labelCol=labelCol, predictionCol=predictionCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        row = cohen_kappa(dataset, self.getLabelCol(), self.getPredictionCol()).first()
        return float(row["kappa"]) if row["kappa"] is not None else 0.0

    def isLargerBetter(self) -> bool:
        return True
