"""Runnable jobs: each takes a SparkSession and the folder holding the input tables, and
returns the job's result as a lazy DataFrame.

Reports read the published warehouse, as the dashboard does.  The warehouse of a folder is
loaded once (``plans.load.ensure_warehouse``) and reused while its input files are unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.plans import analytics, audiences, dashboard, identity, ml, orders, profiling, quality, reports
from tillpoint.plans.all_sources import load_all_sources, reload_diff
from tillpoint.plans.increment import load_feed
from tillpoint.plans.load import ensure_warehouse, etl_load_job, load_from_csv, published_clean, published_star
from tillpoint.plans.star import StarSchema
from tillpoint.schema import DATA_COLUMNS, ORDER_COLUMN
from tillpoint.sources import csv_export
from tillpoint.sources.tables import read_retail_feed, read_retail_raw, read_table, spread_files, table_path
from tillpoint.sources.warehouse import continue_version, current_version, has_table, input_fingerprint, read_published, shared_folder
from tillpoint.streaming import feed


def clean_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions of the inputs in ``folder`` (staged by the warehouse load)."""
    return published_clean(spark, folder)


def star_from_folder(spark: SparkSession, folder: str) -> StarSchema:
    """The published star schema of the inputs in ``folder``; loaded first if needed."""
    return published_star(spark, folder)


# ---- star schema tables ------------------------------------------------------------------

def clean_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_from_folder(spark, folder)


def dim_geography_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).geography


def dim_logistics_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).logistics


def dim_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).products


def dim_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).customers


def fact_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).fact


# ---- dashboard reports -------------------------------------------------------------------

def executive_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.executive_kpis(star_from_folder(spark, folder).fact)


def monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(star_from_folder(spark, folder).fact)


def revenue_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return reports.revenue_by_category(s.fact, s.products)


def order_status_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return reports.order_status_distribution(s.fact, s.logistics)


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return reports.top_products(s.fact, s.products)


def customer_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_kpis(star_from_folder(spark, folder).customers)


def value_segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.value_segmentation(star_from_folder(spark, folder).customers)


def revenue_by_age_group_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_age_group(star_from_folder(spark, folder).customers)


def income_vs_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.income_vs_spend(star_from_folder(spark, folder).customers)


def revenue_by_gender_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return reports.revenue_by_gender(s.fact, s.customers)


def operations_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.operations_kpis(star_from_folder(spark, folder).fact)


def avg_product_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_product_rating(star_from_folder(spark, folder).products)


def category_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_performance(star_from_folder(spark, folder).products)


def shipping_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return reports.shipping_by_status(s.fact, s.logistics)


def nps_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return reports.nps_by_category(s.fact, s.products)


def sentiment_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return reports.sentiment_by_category(s.fact, s.products, s.logistics)


def sentiment_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return reports.sentiment_matrix(reports.sentiment_by_category(s.fact, s.products, s.logistics))


# ---- analyses over the star schema -------------------------------------------------------

def monthly_revenue_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_revenue_growth(star_from_folder(spark, folder).fact)


def nps_score_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return analytics.nps_score_by_category(s.fact, s.products)


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return analytics.cohort_retention(s.fact, s.customers)


def customer_repeat_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_repeat_intervals(star_from_folder(spark, folder).fact)


def customer_monthly_running_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_monthly_running_revenue(star_from_folder(spark, folder).fact)


def top_products_per_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_per_category(star_from_folder(spark, folder).products)


def revenue_rollup_geography_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return analytics.revenue_rollup_geography(s.fact, s.geography)


def revenue_cube_logistics_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return analytics.revenue_cube_logistics(s.fact, s.logistics)


def brand_share_in_category_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return analytics.brand_share_in_category(s.fact, s.products)


def customers_never_delivered_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return analytics.customers_never_delivered(s.fact, s.customers)


def customer_rfm_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return analytics.customer_rfm_scores(s.fact, s.customers)


def income_spend_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.income_spend_correlation(star_from_folder(spark, folder).customers)


def weekday_quarter_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekday_quarter_revenue(star_from_folder(spark, folder).fact)


def payment_mix_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return analytics.payment_mix_by_country(s.fact, s.geography, s.logistics)


def sales_velocity_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_velocity(star_from_folder(spark, folder).fact)


def shipping_status_association_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return analytics.shipping_status_association(s.fact, s.logistics)


def daily_revenue_moving_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue_moving_average(star_from_folder(spark, folder).fact)


def first_vs_repeat_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return analytics.first_vs_repeat_revenue(s.fact, s.customers)


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.products_bought_together(star_from_folder(spark, folder).fact)


def product_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_recommendations(star_from_folder(spark, folder).fact)


def approx_distinct_customers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(star_from_folder(spark, folder).fact)


# ---- data quality --------------------------------------------------------------------------

def quarantine_invalid_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_invalid_rows(read_retail_raw(spark, folder))


def repeat_transaction_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeat_transaction_ids(clean_from_folder(spark, folder))


def customer_attribute_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_attribute_conflicts(clean_from_folder(spark, folder))


def customer_segment_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_segment_history(clean_from_folder(spark, folder))


def warehouse_consistency_check_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return quality.consistency_checks(spark, clean_from_folder(spark, folder), s.tables())


def retail_etl_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return etl_load_job(spark, folder)


def amount_total_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.amount_total_mismatch(read_retail_raw(spark, folder))


def month_label_disagreement_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.month_label_disagreement(read_retail_raw(spark, folder))


# ---- profiling of the raw export ------------------------------------------------------------

def _raw_profile_input(spark: SparkSession, folder: str) -> DataFrame:
    return read_retail_raw(spark, folder)


def profile_head_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_head(read_table(spark, folder, "retail_raw")
                                  .select(ORDER_COLUMN, *DATA_COLUMNS), ORDER_COLUMN, 5)


def profile_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_schema(spark, _raw_profile_input(spark, folder), [ORDER_COLUMN])


def profile_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_nulls(spark, _raw_profile_input(spark, folder), [ORDER_COLUMN])


def profile_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_duplicates(_raw_profile_input(spark, folder), [ORDER_COLUMN])


def profile_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_cardinality(_raw_profile_input(spark, folder), [ORDER_COLUMN])


def profile_value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_value_counts(_raw_profile_input(spark, folder), [ORDER_COLUMN], 20)


def profile_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_numeric(spark, _raw_profile_input(spark, folder), [ORDER_COLUMN])


def approx_profile_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_profile_cardinality(spark, _raw_profile_input(spark, folder),
                                                [ORDER_COLUMN])


def approx_numeric_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_numeric_quantiles(spark, _raw_profile_input(spark, folder),
                                              [ORDER_COLUMN])


def approx_top_brands_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw_profile_input(spark, folder).select(F.col("Product_Brand").alias("product_brand"))
    return profiling.approx_heavy_hitters(raw, "product_brand", 0.05)


# ---- CSV export and transaction feed ------------------------------------------------------

def retail_csv_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    files = spread_files(read_table(spark, folder, "retail_export_files"))
    return csv_export.ingest_export_files(files)[0]


def csv_warehouse_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse from the CSV export files; always a fresh load."""
    files = spread_files(read_table(spark, folder, "retail_export_files"))
    name = input_fingerprint(spark, [table_path(folder, "retail_export_files")])
    return load_from_csv(spark, files, shared_folder(spark, f"csv-warehouse-{name}"))


def export_drift_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV export files compared with the raw export already held."""
    new = retail_csv_ingest_job(spark, folder).select(*DATA_COLUMNS)
    return profiling.export_drift(spark, read_retail_raw(spark, folder), new)


def fulfilment_delays_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed.fulfilment_delays(read_retail_feed(spark, folder))


def feed_late_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_reconciliation(read_retail_feed(spark, folder))


def feed_dedup_redeliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed.drop_redeliveries(read_retail_feed(spark, folder))


def feed_transactions_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed.latest_per_transaction(read_retail_feed(spark, folder))


def feed_status_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed.status_transitions(read_retail_feed(spark, folder))


def feed_daily_revenue_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed.daily_revenue_with_lateness(read_retail_feed(spark, folder), 2)


def feed_customer_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    current = feed.latest_per_transaction(read_retail_feed(spark, folder))
    customers = star_from_folder(spark, folder).customers
    return feed.upsert_customers(customers, feed.feed_customer_totals(current))


def warehouse_feed_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the feed is added to the published warehouse, in a warehouse of its own that
    continues the published one."""
    version = current_version(spark, ensure_warehouse(spark, folder))
    name = f"{version.rsplit('/v=', 1)[1]}-{input_fingerprint(spark, [table_path(folder, 'retail_feed')])}"
    target = shared_folder(spark, f"feed-warehouse-{name}")
    if current_version(spark, target) is None:
        continue_version(spark, version, target)
    load_feed(spark, target, read_retail_feed(spark, folder))
    return read_published(spark, target)["fact_transactions"]


def feed_segment_at_purchase_job(spark: SparkSession, folder: str) -> DataFrame:
    return orders.segment_at_purchase(read_retail_feed(spark, folder), customer_segment_history_job(spark, folder))


def combinable_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return orders.combinable_orders(read_retail_feed(spark, folder))


def order_backlog_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_backlog(read_retail_feed(spark, folder))


def feed_business_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    return audiences.business_classes(read_retail_feed(spark, folder))


def customer_survey_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return audiences.survey_sample(star_from_folder(spark, folder).customers)


def anonymous_customer_release_job(spark: SparkSession, folder: str) -> DataFrame:
    return audiences.anonymous_release(star_from_folder(spark, folder).customers, clean_from_folder(spark, folder))


def audience_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries are written beside the warehouse version that they belong to, and read from then on."""
    target = ensure_warehouse(spark, folder)
    written = f"{current_version(spark, target)}/audiences"
    if not has_table(spark, written):
        star = star_from_folder(spark, folder)
        audiences.audience_summaries(star.fact, star.products).write.parquet(written)
    return audiences.audience_overlap(spark.read.parquet(written))


def _all_sources_target(spark: SparkSession, folder: str) -> str:
    inputs = [table_path(folder, name) for name in ("retail_raw", "retail_export_files", "retail_feed")]
    return shared_folder(spark, f"all-sources-{input_fingerprint(spark, inputs)}")


def all_sources_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load one warehouse from all sources; always a fresh load."""
    files = spread_files(read_table(spark, folder, "retail_export_files"))
    return load_all_sources(spark, read_retail_raw(spark, folder), files, read_retail_feed(spark, folder), _all_sources_target(spark, folder))


def warehouse_reload_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a reload from all sources would change in the published warehouse, which stays as it is."""
    target = _all_sources_target(spark, folder)
    if current_version(spark, target) is None:
        all_sources_load_job(spark, folder)
    old = read_published(spark, ensure_warehouse(spark, folder))
    return reload_diff(spark, old, read_published(spark, target), shared_folder(spark, f"reload-review/{uuid.uuid4().hex}"))


# ---- entity resolution ---------------------------------------------------------------------

def customer_identity_resolution_job(spark: SparkSession, folder: str) -> DataFrame:
    return identity.customer_identity_clusters(read_retail_raw(spark, folder))


def brand_spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return identity.brand_spelling_groups(read_retail_raw(spark, folder))


# ---- models ----------------------------------------------------------------------------------

def rating_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out: records whose record_no is divisible by 5 are predicted, the rest train."""
    raw = read_retail_raw(spark, folder)
    return ml.rating_prediction(raw, (F.col("record_no") % 5) == 0)


def loyalty_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return ml.loyalty_prediction(s.fact, s.customers)


def customer_kmeans_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_folder(spark, folder)
    return ml.customer_kmeans_segments(s.fact, s.customers)


# ---- whole-page refreshes --------------------------------------------------------------------

def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_refresh(star_from_folder(spark, folder))


def raw_profile_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.raw_profile_report(spark, read_retail_raw(spark, folder), ORDER_COLUMN)


def household_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    clusters = identity.customer_identity_clusters(read_retail_raw(spark, folder))
    return identity.household_revenue(clusters, star_from_folder(spark, folder).customers)
