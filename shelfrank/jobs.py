"""Registry of all jobs. Each job takes `(spark, data_dir)` and returns a DataFrame."""

from shelfrank.models.clicks import click_ranker
from shelfrank.models.elasticity import price_elasticity
from shelfrank.models.embeddings import product_embeddings
from shelfrank.models.factors import factor_recommendations
from shelfrank.models.forecast import demand_forecast
from shelfrank.models.propensity import purchase_propensity
from shelfrank.models.segments import user_segments
from shelfrank.models.uplift import promo_uplift
from shelfrank.plans.catalog.dumps import catalog_dump_changes, catalog_reconcile
from shelfrank.plans.catalog.history import product_history_merge
from shelfrank.plans.catalog.state import (
    catalog_snapshot,
    enrich_events_asof,
    late_catalog_corrections,
    missing_catalog_products,
)
from shelfrank.plans.catalog.stock import (
    product_alerts,
    stockout_demand,
    substitute_products,
)
from shelfrank.plans.feedback.list_quality import (
    recommendation_audit,
    recommendation_churn,
    recommendation_coverage,
)
from shelfrank.plans.feedback.responses import (
    purchase_attribution,
    recommendation_click_rates,
)
from shelfrank.plans.feeds.archive import (
    backfill_late_activity,
    decode_click_records,
    merge_click_archive,
)
from shelfrank.plans.feeds.erasure import erase_inactive_users
from shelfrank.plans.feeds.health import approx_delay_quantiles, topic_health
from shelfrank.plans.pricing.prices import (
    effective_price_timeline,
    match_promos,
    priced_catalog,
)
from shelfrank.plans.pricing.revenue import promo_cost_report, revenue_rollup
from shelfrank.plans.pricing.trial import promo_trial_effects
from shelfrank.plans.products.associations import (
    bought_together_rules,
    frequent_product_sets,
    similar_products_cosine,
    viewed_then_bought,
)
from shelfrank.plans.products.pair_counts import pair_counts_incremental
from shelfrank.plans.products.paths import (
    frequent_browse_paths,
    next_product_transitions,
)
from shelfrank.plans.recommend.allocation import allocate_offers
from shelfrank.plans.recommend.backtest import recommender_backtest
from shelfrank.plans.recommend.lists import (
    candidate_pool,
    recommend_batch,
    recommend_popular,
    recommend_topic_replay,
)
from shelfrank.plans.recommend.new_arrivals import recommend_new_arrivals
from shelfrank.plans.recommend.publishing import publish_recommendations
from shelfrank.plans.recommend.signals import (
    product_neighbours,
    trending_by_category,
    trending_products,
    user_affinity,
)
from shelfrank.plans.recommend.storefront import (
    explain_recommendations,
    recommend_varied,
    revalidate_lists,
)
from shelfrank.plans.shoppers.audiences import (
    approx_audience_overlap,
    approx_product_reach,
    approx_rolling_active_users,
)
from shelfrank.plans.shoppers.journeys import (
    cohort_retention,
    conversion_funnel,
    first_contact,
    user_sessions,
)
from shelfrank.plans.shoppers.lookalikes import approx_similar_users
from shelfrank.plans.shoppers.profiles import automated_users, user_category_profile
from shelfrank.streaming.events import (
    dedup_events_stream,
    price_events_stream,
    user_totals_restart,
)
from shelfrank.streaming.feedback import recommendation_click_stream
from shelfrank.streaming.hot_keys import approx_hot_keys_stream
from shelfrank.streaming.hours import catch_up_partitions_stream
from shelfrank.streaming.ingest import (
    ingest_clickstream,
    ingest_product_changes,
    ingest_promo_rules,
)
from shelfrank.streaming.online_ranker import online_ranker_stream
from shelfrank.streaming.prices import live_prices_stream
from shelfrank.streaming.recent import (
    recent_products_expiry_stream,
    recent_products_stream,
)
from shelfrank.streaming.recommender import backfill_recommendations, recommend_stream
from shelfrank.streaming.reminders import abandoned_interest_stream
from shelfrank.streaming.retention import retention_cleanup
from shelfrank.streaming.service import recommend_live_topics
from shelfrank.streaming.serving import serving_table_upsert
from shelfrank.streaming.sessions import sessions_stream
from shelfrank.streaming.windows import (
    demand_spike_stream,
    sliding_activity_stream,
    trending_stream,
    tumbling_activity_stream,
)
from shelfrank.streaming.withdrawals import withdraw_lists_stream

__all__ = [
    "abandoned_interest_stream",
    "allocate_offers",
    "approx_audience_overlap",
    "approx_delay_quantiles",
    "approx_hot_keys_stream",
    "approx_product_reach",
    "approx_rolling_active_users",
    "approx_similar_users",
    "automated_users",
    "backfill_late_activity",
    "backfill_recommendations",
    "bought_together_rules",
    "candidate_pool",
    "catalog_dump_changes",
    "catalog_reconcile",
    "catalog_snapshot",
    "catch_up_partitions_stream",
    "click_ranker",
    "cohort_retention",
    "conversion_funnel",
    "decode_click_records",
    "dedup_events_stream",
    "demand_forecast",
    "demand_spike_stream",
    "effective_price_timeline",
    "enrich_events_asof",
    "erase_inactive_users",
    "explain_recommendations",
    "factor_recommendations",
    "first_contact",
    "frequent_browse_paths",
    "frequent_product_sets",
    "ingest_clickstream",
    "ingest_product_changes",
    "ingest_promo_rules",
    "late_catalog_corrections",
    "live_prices_stream",
    "match_promos",
    "merge_click_archive",
    "missing_catalog_products",
    "next_product_transitions",
    "online_ranker_stream",
    "pair_counts_incremental",
    "price_elasticity",
    "price_events_stream",
    "priced_catalog",
    "product_alerts",
    "product_embeddings",
    "product_history_merge",
    "product_neighbours",
    "promo_cost_report",
    "promo_trial_effects",
    "promo_uplift",
    "publish_recommendations",
    "purchase_attribution",
    "purchase_propensity",
    "recent_products_expiry_stream",
    "recent_products_stream",
    "recommend_batch",
    "recommend_live_topics",
    "recommend_new_arrivals",
    "recommend_popular",
    "recommend_stream",
    "recommend_topic_replay",
    "recommend_varied",
    "recommendation_audit",
    "recommendation_churn",
    "recommendation_click_rates",
    "recommendation_click_stream",
    "recommendation_coverage",
    "recommender_backtest",
    "retention_cleanup",
    "revalidate_lists",
    "revenue_rollup",
    "serving_table_upsert",
    "sessions_stream",
    "similar_products_cosine",
    "sliding_activity_stream",
    "stockout_demand",
    "substitute_products",
    "topic_health",
    "trending_by_category",
    "trending_products",
    "trending_stream",
    "tumbling_activity_stream",
    "user_affinity",
    "user_category_profile",
    "user_segments",
    "user_sessions",
    "user_totals_restart",
    "viewed_then_bought",
    "withdraw_lists_stream",
]
