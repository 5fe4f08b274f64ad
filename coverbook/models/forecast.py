"""Shared lifecycle of the forecast models: train, save, score and evaluate."""

import logging
from abc import ABC, abstractmethod

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit

from coverbook.frames import create_literal_df, union_all
from coverbook.models.snapshots import Outlook
from coverbook.plans.book import Book
from coverbook.schemas import DOUBLE, build_schema
from coverbook.session import run_concurrently
from coverbook.sources.catalog import Database, publish_table
from coverbook.sources.scratch import materialize

log = logging.getLogger(__name__)


class Forecast(ABC):
    """A generalised linear model of policy or customer outcomes over a forecast horizon.

    It is trained on the previous horizon, whose outcomes were known by the cutoff, so data
    extracted after the cutoff cannot leak into the scores.
    """

    key: str
    score: str
    shown: tuple[str, ...] = ()
    family = "binomial"
    has_intercept = True
    regularisation = 0.002
    # Further decimal places would only show floating-point noise from task completion order.
    decimals = 6

    def __init__(self, book: Book, horizon: Outlook, marts: Database | None = None):
        self.book = book
        self.outlook = horizon
        self.marts = marts or Database(book.spark)
        self.model_path = f"{self.marts.base}/_models/{self.score}/{horizon.cutoff}"

    @abstractmethod
    def subjects(self, horizon: Outlook) -> DataFrame:
        """Return one row per policy or customer to score, using data as of the cutoff."""

    @abstractmethod
    def features(self) -> dict[str, Column]:
        """Return named feature expressions over the ``subjects`` columns. Nulls are treated as 0."""

    @abstractmethod
    def outcomes(self, horizon: Outlook) -> DataFrame:
        """Return at most one ``outcome`` per key, using data as of the end of the horizon."""

    def label(self) -> Column:
        """Derive the training label from ``outcome``, which is null for keys without one."""
        return coalesce("outcome", lit(0))

    def weight(self) -> Column:
        return lit(1)

    def run(self) -> DataFrame:
        """Train and save the model, then publish, evaluate and return the saved model's scores."""
        _, features, outcomes = run_concurrently(
            self.book.spark,
            self.train,
            lambda: materialize(
                self._with_features(self.subjects(self.outlook), *self.shown)
            ),
            lambda: materialize(self.later_outcomes()),
        )
        predictions = PipelineModel.load(self.model_path).transform(features)
        score = F.round(greatest("prediction", lit(0.0)), self.decimals).alias(
            self.score
        )
        scores = publish_table(
            predictions.select(self.key, *self.shown, score), self.score, self.marts
        )
        log.info(
            "%s against later outcomes: %s", self.score, self.evaluate(scores, outcomes)
        )
        return scores

    def train(self) -> None:
        """Fit the model on the previous horizon and save it."""
        train_horizon = self.outlook.previous()
        labelled = self.subjects(train_horizon).join(
            self.outcomes(train_horizon), self.key, "left"
        )
        label = self.label().cast(DOUBLE).alias("label")
        weight = self.weight().cast(DOUBLE).alias("weight")
        examples = materialize(self._with_features(labelled, label, weight))
        # Two low-weight pseudo-observations keep the fit defined on empty or single-label data.
        prior = create_literal_df(
            self.book.spark,
            [(0.0, 1e-3), (1.0, 1e-3)],
            build_schema(label=DOUBLE, weight=DOUBLE),
        )
        stages = [
            VectorAssembler(inputCols=list(self.features()), outputCol="features"),
            GeneralizedLinearRegression(
                family=self.family,
                fitIntercept=self.has_intercept,
                regParam=self.regularisation,
                weightCol="weight",
            ),
        ]
        model = Pipeline(stages=stages).fit(union_all([examples, prior]).fillna(0))
        model.write().overwrite().save(self.model_path)

    def later_outcomes(self) -> DataFrame:
        """Return the actual outcomes used to evaluate the scores."""
        return self.outcomes(self.outlook)

    def evaluate(self, scores: DataFrame, outcomes: DataFrame) -> dict[str, float]:
        """Compute evaluation metrics for the scores against the actual outcomes."""
        labelled_scores = scores.join(outcomes, self.key, "left")
        return self.metrics(
            labelled_scores.select(self.score, self.label().cast(DOUBLE).alias("label"))
        )

    def metrics(self, labelled_scores: DataFrame) -> dict[str, float]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=self.score)
        return {"area_under_roc": evaluator.evaluate(labelled_scores)}

    def _with_features(self, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        features = [
            coalesce(feature.cast(DOUBLE), lit(0.0)).alias(name)
            for name, feature in self.features().items()
        ]
        return df.select(self.key, *extra_cols, *features)
