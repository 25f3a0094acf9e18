"""Online training of a click model from the recommendation and click streams.

There is one model version per UTC day. It is trained on every impression whose attribution window
and allowed lateness elapsed before that day began, and it scores that day's impressions. Scores
therefore depend only on event time, never on micro-batch boundaries.
"""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit

from shelfrank.functions.time import DAY, epoch_period, shift_time
from shelfrank.functions.vectors import dot
from shelfrank.models.clicks import impression_features
from shelfrank.models.logistic import clip_probability
from shelfrank.operators.publications import is_status_record
from shelfrank.plans.feedback.responses import (
    CLICK_SCHEMA,
    IMPRESSION_KEY,
    filter_click_events,
    attribute_clicks,
)
from shelfrank.session import cached
from shelfrank.settings import ALLOWED_LATENESS, CLICK_WINDOW
from shelfrank.sources.feeds import CLICKSTREAM, RECOMMENDATIONS
from shelfrank.sources.partitioning import (
    DatePartitioning,
    expand_day_partitions,
    day_range_from_earliest,
)
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.replay import replay

# The prior intercept, corresponding to a click-through rate of about 5%.
_INITIAL_LOG_ODDS = -3.0
# Maximum Newton step and convergence tolerance, as changes in a typical impression's log odds.
_LONGEST_STEP, _LAST_STEP = 1.0, 0.25


def _feature_columns() -> list[Column]:
    return [lit(1.0), *impression_features().values()]


def _predict_probability(weights: Column) -> Column:
    return clip_probability(1 / (1 + exp(-dot("inputs", weights))))


@dataclass(frozen=True)
class Belief:
    """A Gaussian distribution over the weights of a Bayesian logistic regression."""

    weights: np.ndarray
    precision: np.ndarray

    @classmethod
    def prior(cls) -> "Belief":
        """Return the prior distribution, used before any feedback is observed."""
        num_features = len(_feature_columns())
        return cls(
            np.array([_INITIAL_LOG_ODDS] + [0.0] * (num_features - 1)),
            np.eye(num_features),
        )

    def updated(self, examples: DataFrame) -> "Belief":
        """Return the posterior given `examples` labeled by `clicked` (a Laplace approximation).

        Spark aggregates the gradient and Hessian for each Newton step. The precision matrix
        summarizes all earlier examples, so they are not read again.
        """
        num_features = len(self.weights)
        weights = self.weights
        upper_indices = np.triu_indices(num_features)
        agg_exprs = [
            f"sum((p - int(clicked)) * inputs[{i}])" for i in range(num_features)
        ]
        agg_exprs += [
            f"sum(p * (1 - p) * inputs[{i}] * inputs[{j}])"
            for i, j in np.transpose(upper_indices)
        ]
        while True:
            scored = examples.withColumn(
                "p", _predict_probability(lit(weights.tolist()))
            )
            totals = np.nan_to_num(
                np.array(scored.selectExpr(*agg_exprs).first(), float)
            )
            hessian = np.zeros((num_features, num_features))
            hessian[upper_indices] = hessian.T[upper_indices] = totals[num_features:]
            gradient = totals[:num_features] + self.precision @ (weights - self.weights)
            step = np.linalg.solve(self.precision + hessian, gradient)
            step_norm = np.sqrt(abs(step @ hessian @ step) / (hessian[0, 0] or 1))
            weights = weights - step / max(1, step_norm / _LONGEST_STEP)
            if step_norm < _LAST_STEP:
                return Belief(weights, self.precision + hessian)


class OnlineRanker(StreamJob):
    """Scores impressions on arrival, and trains on a day's feedback once a later day has impressions.

    Rows read after the model was trained on their day trigger retraining and rescoring from that
    day onward.
    """

    feeds = (RECOMMENDATIONS, CLICKSTREAM)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: timedelta = ALLOWED_LATENESS,
        *,
        window: timedelta = CLICK_WINDOW,
    ) -> None:
        super().__init__(spark, folder, delay)
        self.window = window
        self.showings = self.table(
            "showings",
            RECOMMENDATIONS.schema,
            DatePartitioning("as_of"),
            *IMPRESSION_KEY,
        )
        self.clicks = self.ledger("clicks", CLICK_SCHEMA)
        self.models = self.versions(
            "models",
            "model_version bigint, weights array<double>, precision array<array<double>>",
        )
        self.scores = self.table(
            "scores",
            "user_id bigint, batch_id bigint, rank int, product_id bigint, as_of timestamp,"
            " model_version bigint, click_probability double, clicked boolean",
            DatePartitioning("as_of"),
        )

    def plan(self, recommendations: DataFrame, events: DataFrame) -> DataFrame:
        impressions = recommendations.where(~is_status_record())
        clicks = filter_click_events(self.on_time(events))
        return impressions.unionByName(clicks, allowMissingColumns=True)

    def beliefs(self, before: int | None = None) -> dict[int, Belief]:
        """Return the model for each day with impressions, keyed by epoch day."""
        model_rows = self.models.latest(before).collect()
        return {day: Belief(*map(np.array, params)) for day, *params in model_rows}

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.showings.append_new(batch_df.dropna(subset=["batch_id"]), batch_id)
        self.clicks.append_new(batch_df.dropna(subset=["event_id"]), batch_id)
        attribution_days = expand_day_partitions(
            self.clicks.changed(batch_id), back=self.window
        )
        days_to_rescore = day_range_from_earliest(
            self.showings.changed(batch_id) | attribution_days
        )
        models_by_day = {
            day: m
            for day, m in self.beliefs(batch_id).items()
            if day <= days_to_rescore.start
        }

        trained_until = max(models_by_day, default=days_to_rescore.start)
        days_to_scan = day_range_from_earliest(
            expand_day_partitions([trained_until], back=self.window + self.delay)
        )
        with cached(self._examples(days_to_scan)) as examples:
            model = models_by_day.get(trained_until) or Belief.prior()
            for day in sorted(self.showings.partitions() - models_by_day.keys()):
                training_df = examples.where(
                    col("settled_on").between(trained_until, day - 1)
                )
                model = models_by_day[day] = model.updated(training_df)
                trained_until = day
            scored = (
                examples.where(col("model_version") >= days_to_rescore.start)
                .join(self._store(models_by_day, batch_id), "model_version")
                .withColumn("click_probability", _predict_probability(col("weights")))
            )
            self.scores.replace(scored, batch_id)

    def _examples(self, days: range) -> DataFrame:
        impressions = self.showings.read(only=days)
        clicks = self.clicks.read(only=days)
        examples = attribute_clicks(impressions, clicks, self.window).withColumns(
            {
                "inputs": array(*_feature_columns()),
                "clicked": col("click_count") > 0,
                "model_version": epoch_period("as_of", DAY),
                "settled_on": epoch_period(
                    shift_time("as_of", self.window + self.delay), DAY
                ),
            }
        )
        # Sort so that a scan filtered to one day can skip the cached blocks of other days.
        return examples.sortWithinPartitions("settled_on")

    def _store(self, models_by_day: dict[int, Belief], batch_id: int) -> DataFrame:
        model_rows = [
            (day, m.weights.tolist(), m.precision.tolist())
            for day, m in models_by_day.items()
        ]
        models_pdf = pd.DataFrame(model_rows, columns=self.models.schema.names)
        models_df = self.spark.createDataFrame(models_pdf, self.models.schema)
        return self.models.write(models_df.coalesce(1), batch_id)

    def result(self) -> DataFrame:
        """Return each impression's score, model version and current click label."""
        return self.scores.read()


def online_ranker_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Train a click model incrementally, scoring each impression with the model for its day."""
    return replay(OnlineRanker(spark, folder), data_dir, loads)
