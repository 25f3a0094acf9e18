"""Click probability prediction for recommendation impressions."""

import uuid
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p

from shelfrank.functions.time import to_timestamp_column, shift_time
from shelfrank.models.logistic import fit_logistic, with_probability
from shelfrank.operators.events import USER_PRODUCT, interactions
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import COOCCURRENCE
from shelfrank.plans.feedback.responses import (
    IMPRESSION_KEY,
    filter_click_events,
    attribute_clicks,
)
from shelfrank.session import materialize, resolve_work_dir
from shelfrank.settings import AS_OF, CLICK_WINDOW
from shelfrank.sources.readers import read_clickstream, read_recommendations


def impression_features() -> dict[str, Column]:
    """Return non-null feature expressions derived from an impression's own columns.

    The two recommendation reasons score on different scales, so each gets its own coefficient.
    """

    def log_scale(col_name: str) -> Column:
        return log1p(greatest(col_name, lit(0)))

    is_personalized = (col("reason") == COOCCURRENCE).cast("double")
    return {
        "log_rank": log_scale("rank"),
        "personal": is_personalized,
        "personal_score": is_personalized * log_scale("score"),
        "popular_score": (1 - is_personalized) * log_scale("score"),
        "unpriced": col("final_price_cents").isNull().cast("double"),
        "promoted": col("rule_id").isNotNull().cast("double"),
    }


def build_click_examples(
    impressions: DataFrame, events: DataFrame, window: timedelta
) -> DataFrame:
    """Deduplicate impressions and add features, including `familiar`, and the `clicked` label."""
    first_interactions = (
        interactions(events).groupBy(*USER_PRODUCT).agg(F.min("ts").alias("met_at"))
    )
    labeled = attribute_clicks(
        impressions.distinct(), filter_click_events(events), window
    )
    return lookup_join(labeled, first_interactions, USER_PRODUCT, "left").withColumns(
        {
            **impression_features(),
            "familiar": (col("met_at") < col("as_of")).eqNullSafe(True).cast("double"),
            "clicked": col("click_count") > 0,
        }
    )


def click_ranker(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    window: timedelta = CLICK_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Train and save a click model, then score the impressions at or after `as_of`.

    Training uses only impressions whose attribution window has closed by `as_of`.
    """
    impressions = read_recommendations(spark, data_dir)
    events = read_clickstream(spark, data_dir)
    examples = materialize(
        build_click_examples(impressions, events, window), "click-examples"
    )
    training_df = examples.filter(
        shift_time("as_of", window) <= to_timestamp_column(as_of)
    )
    version = f"{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = f"{resolve_work_dir(spark, 'click-ranker', folder)}/click_models/{version}"
    fit_logistic(training_df, [*impression_features(), "familiar"], "clicked").save(
        path
    )

    scoring_df = examples.filter(col("as_of") >= to_timestamp_column(as_of))
    predictions = with_probability(
        scoring_df, PipelineModel.load(path), "click_probability"
    )
    return predictions.select(
        *IMPRESSION_KEY, "product_id", "clicked", "click_probability"
    )
