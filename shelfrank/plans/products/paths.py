"""Product-to-product transitions and frequent browse paths."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    when,
)

from shelfrank.operators.events import EVENT_ORDER, get_distinct_interactions
from shelfrank.operators.graph import with_transition_probabilities
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import with_next, with_previous
from shelfrank.operators.sessions import SESSION_KEY, count_transitions, with_session
from shelfrank.session import materialize
from shelfrank.settings import SESSION_GAP
from shelfrank.sources.readers import read_clickstream


def next_product_transitions(
    spark: SparkSession, data_dir: str, *, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute product-to-product transition probabilities within sessions."""
    interaction_events = get_distinct_interactions(read_clickstream(spark, data_dir))
    transitions = materialize(count_transitions(interaction_events, gap), "transitions")
    probabilities = with_transition_probabilities(
        transitions.toDF("source", "target", "weight")
    )
    return probabilities.toDF(*transitions.columns, "probability")


def build_session_path_steps(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each session's interactions, dropping consecutive repeats of the same product."""
    sessionized = with_session(get_distinct_interactions(events), gap)
    sessionized = sessionized.select(*SESSION_KEY, *EVENT_ORDER, "product_id")
    lagged = with_previous(
        sessionized, SESSION_KEY, EVENT_ORDER, "product_id", ["previous"]
    )
    return lagged.filter(~col("previous").eqNullSafe(col("product_id"))).drop(
        "previous"
    )


def frequent_browse_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    min_sessions: int = 3,
    min_length: int = 3,
    max_length: int = 5,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Find frequent paths of `min_length` to `max_length` consecutive products across sessions."""
    steps = materialize(
        build_session_path_steps(read_clickstream(spark, data_dir), gap), "route-steps"
    )
    step_cols = ["product_id", *(f"ahead_{offset}" for offset in range(1, max_length))]
    sequences = with_next(steps, SESSION_KEY, EVENT_ORDER, "product_id", step_cols[1:])
    sequences = sequences.dropna(subset=[step_cols[min_length - 1]])

    # Prune by prefix: most prefixes are rare, and a path cannot be more frequent than its prefix.
    prefix_cols = step_cols[:min_length]
    frequent_prefixes = (
        sequences.groupBy(*prefix_cols).count().filter(col("count") >= min_sessions)
    )
    paths = [
        when(col(step_cols[length - 1]).isNotNull(), array(*step_cols[:length]))
        for length in range(min_length, max_length + 1)
    ]
    return (
        lookup_join(sequences, frequent_prefixes, prefix_cols, "left_semi")
        .select(
            *SESSION_KEY, explode(array_compact(array(*paths))).alias("product_ids")
        )
        .groupBy("product_ids")
        .agg(
            count_distinct(*SESSION_KEY).alias("sessions"),
            count("*").alias("occurrences"),
        )
        .filter(col("sessions") >= min_sessions)
    )
