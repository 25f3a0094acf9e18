"""Offer allocation for a mailing: at most one offer per user, with a per-product capacity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, struct

from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import first_per_group, top_n_per_group
from shelfrank.plans.recommend.lists import candidate_pool
from shelfrank.session import materialize, resolve_work_dir
from shelfrank.settings import AS_OF, DEFAULT_RANKING, RankingParams
from shelfrank.sources.tables import write_version


def allocate(candidates: DataFrame, capacity: int) -> DataFrame:
    """Return each user's allocated candidate, if any, with its preference rank as `choice`.

    The result equals a greedy best-first allocation of at most one product per user and `capacity`
    users per product. Since both sides share one ranking, it is also the unique stable matching,
    which deferred acceptance finds in parallel (Gale and Shapley, 1962). Each iteration sets a
    cutoff for every full product at its lowest-ranked accepted proposal, and prunes all candidates
    ranked below a cutoff at once. Only rejected users propose again.
    """
    sort_key = struct("tier", (-col("score")).alias("lack"), "product_id", "user_id")
    choice_rank = row_number().over(Window.partitionBy("user_id").orderBy(sort_key))
    choices = materialize(candidates.withColumn("choice", choice_rank), "choices")
    proposals = choices.filter(col("choice") == 1)
    while True:
        accepted = top_n_per_group(
            proposals, ["product_id"], [sort_key], capacity, "seat"
        )
        accepted = materialize(accepted, "held")
        rejected_users = proposals.join(accepted, "user_id", "left_anti").select(
            "user_id"
        )
        cutoffs = accepted.filter(col("seat") == capacity).select(
            "product_id", sort_key.alias("bar")
        )
        options = lookup_join(choices, rejected_users, ["user_id"])
        options = lookup_join(options, cutoffs, ["product_id"], "left")
        eligible = options.filter(col("bar").isNull() | (sort_key < col("bar"))).drop(
            "bar"
        )
        new_proposals = materialize(
            first_per_group(eligible, ["user_id"], ["choice"]), "proposals"
        )
        if new_proposals.isEmpty():
            all_users = choices.filter(col("choice") == 1).select("user_id")
            allocations = all_users.join(accepted, "user_id", "left")
            return allocations.select(
                "user_id", "product_id", "reason", "score", "choice"
            )
        proposals = accepted.drop("seat").unionByName(new_proposals)


def allocate_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    capacity: int = 10,
    params: RankingParams = DEFAULT_RANKING,
    folder: str | None = None,
) -> DataFrame:
    """Allocate up to one product per user for a mailing, capped at `capacity` users per product."""
    offers = allocate(
        candidate_pool(spark, data_dir, as_of=as_of, params=params), capacity
    )
    return write_version(offers, f"{resolve_work_dir(spark, 'offers', folder)}/offers")
