"""Queries over a folder of raw extracts, callable as ``f(spark, data_dir)``.

Each function reads the six raw tables (``<data_dir>/<table>.parquet``),
derives the layers it needs with the default run parameters, and returns a
lazy DataFrame. Numbering keys, counting rows to size the parts in which they
are grouped, and storing tables that are read several times run jobs while the
plan is built.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import checks, deliveries, forecast, people, profiles, recommendations, reports, rollups, segmentation, silver
from ledgerloom.plans.model import SalesModel
from ledgerloom.session import checkpoint_dir
from ledgerloom.sources import deliveries as D
from ledgerloom.sources.parquet import read_table
from ledgerloom.sources.tables import TableStore, new_run_id
from ledgerloom.streaming import sales as streaming

Query = Callable[[SparkSession, str], DataFrame]


def _over_model(build: Callable[[SalesModel], DataFrame]) -> Query:
    @functools.wraps(build)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(SalesModel(spark, data_dir))

    return run


def _model_attribute(name: str, doc: str) -> Query:
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return getattr(SalesModel(spark, data_dir), name)

    run.__name__ = run.__qualname__ = name
    run.__doc__ = doc
    return run


# silver and gold tables
silver_customers = _model_attribute("silver_customers", "Silver customers: one latest record per id.")
silver_products = _model_attribute("silver_products", "Silver product versions with rebuilt validity.")
silver_sales = _model_attribute("silver_sales", "Silver sales lines with parsed dates and repaired money.")
silver_demographics = _model_attribute("silver_demographics", "Silver ERP demographics.")
silver_locations = _model_attribute("silver_locations", "Silver ERP locations.")
silver_categories = _model_attribute("silver_categories", "Silver ERP categories.")
dim_customers = _model_attribute("dim_customers", "Customer dimension with dense surrogate keys.")
dim_products = _model_attribute("dim_products", "Product dimension with dense surrogate keys.")
fact_sales = _model_attribute("fact_sales", "Sales fact keyed by the dimensions of the same run.")

# checks
customer_id_check = _over_model(checks.customer_id_check)
product_id_check = _over_model(checks.product_id_check)
product_name_whitespace = _over_model(checks.product_name_whitespace)
negative_cost_check = _over_model(checks.negative_cost_check)
validity_range_check = _over_model(checks.validity_range_check)
sales_int_date_check = _over_model(checks.sales_int_date_check)
sales_date_order_check = _over_model(checks.sales_date_order_check)
sales_amount_check = _over_model(checks.sales_amount_check)
birthdate_bounds_check = _over_model(checks.birthdate_bounds_check)
silver_birthdate_check = _over_model(checks.silver_birthdate_check)
gender_mapping_preview = _over_model(checks.gender_mapping_preview)
location_key_preview = _over_model(checks.location_key_preview)
code_value_profile = _over_model(checks.code_value_profile)
country_values_sorted = _over_model(checks.country_values_sorted)
used_category_ids = _over_model(checks.used_category_ids)
category_whitespace = _over_model(checks.category_whitespace)
customer_name_whitespace = _over_model(checks.customer_name_whitespace)
gender_source_comparison = _over_model(checks.gender_source_comparison)
customer_match_coverage = _over_model(checks.customer_match_coverage)
string_width_violations = _over_model(checks.string_width_violations)
duplicate_sales_lines = _over_model(checks.duplicate_sales_lines)
column_profile = _over_model(checks.column_profile)
dim_customer_key_unique = _over_model(checks.dim_customer_key_unique)
dim_product_key_unique = _over_model(checks.dim_product_key_unique)
dim_customer_id_duplicates = _over_model(checks.dim_customer_id_duplicates)
dim_product_number_duplicates = _over_model(checks.dim_product_number_duplicates)
orphan_fact_products = _over_model(checks.orphan_fact_products)
orphan_fact_customers = _over_model(checks.orphan_fact_customers)
silver_quality_report = _over_model(checks.silver_quality_report)
gold_quality_report = _over_model(checks.gold_quality_report)


# reports

def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, units, orders and active customers."""
    return reports.sales_by_month(SalesModel(spark, data_dir).silver_sales)


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue, units, orders and active customers."""
    return reports.sales_by_year(SalesModel(spark, data_dir).silver_sales)


def running_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue within each year by month."""
    return reports.running_sales_by_month(SalesModel(spark, data_dir).silver_sales)


def product_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly product revenue against its average and previous year."""
    return reports.product_yearly_performance(SalesModel(spark, data_dir).silver_sales)


def category_share_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue and share of all revenue."""
    m = SalesModel(spark, data_dir)
    return reports.category_share_of_sales(m.fact_sales, m.dim_products)


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, customers and lines per customer country."""
    m = SalesModel(spark, data_dir)
    return reports.sales_by_country(m.fact_sales, m.dim_customers)


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per buying customer."""
    m = SalesModel(spark, data_dir)
    return reports.customer_report(m.silver_sales, m.silver_customers, m.params.as_of)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP, Regular or New customers."""
    m = SalesModel(spark, data_dir)
    return reports.customer_segments(reports.customer_report(m.silver_sales, m.silver_customers, m.params.as_of))


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sold product."""
    m = SalesModel(spark, data_dir)
    return reports.product_report(m.silver_sales, m.params.as_of)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-selling products per category."""
    m = SalesModel(spark, data_dir)
    return reports.top_products_by_category(m.fact_sales, m.dim_products)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sales order."""
    return reports.order_summary(SalesModel(spark, data_dir).silver_sales)


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping performance per order month."""
    return reports.fulfilment_times(SalesModel(spark, data_dir).silver_sales)


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-order customers per month with running total."""
    return reports.new_customers_by_month(SalesModel(spark, data_dir).silver_sales)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention by acquisition cohort."""
    return reports.cohort_retention(SalesModel(spark, data_dir).silver_sales)


def customer_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue by age band."""
    m = SalesModel(spark, data_dir)
    return reports.customer_age_bands(m.dim_customers, m.fact_sales, m.params.as_of)


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order days and gaps per customer."""
    return reports.repeat_purchase_gaps(SalesModel(spark, data_dir).silver_sales)


def pareto_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by revenue with cumulative share."""
    return reports.pareto_products(SalesModel(spark, data_dir).silver_sales)


def sales_by_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines matched to the product version valid on their date."""
    m = SalesModel(spark, data_dir)
    return reports.sales_by_product_version(m.silver_sales, m.silver_products)


def gross_margin_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue, cost and margin at the valid version's cost."""
    m = SalesModel(spark, data_dir)
    return reports.gross_margin_by_year(reports.sales_by_product_version(m.silver_sales, m.silver_products))


def sales_by_product_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly lines, revenue and units per product version."""
    m = SalesModel(spark, data_dir)
    return rollups.product_version_summary(reports.sales_by_product_version(m.silver_sales, m.silver_products))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue before cleaning, after cleaning and in the fact."""
    m = SalesModel(spark, data_dir)
    sales = silver.silver_sales(m.raw("crm_sales_details"), m.params.loaded_at, keep_raw=["sls_sales"])
    return rollups.reconcile_layers(sales, m.fact_sales)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and customers by year, country and category, with every subtotal."""
    m = SalesModel(spark, data_dir)
    return rollups.sales_cube(m.fact_sales, m.dim_customers, m.dim_products)


def sales_by_customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and customers by gender and marital status."""
    m = SalesModel(spark, data_dir)
    return reports.sales_by_customer_attributes(m.fact_sales, m.dim_customers)


def inactive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products without recent sales."""
    m = SalesModel(spark, data_dir)
    return reports.inactive_products(m.dim_products, m.silver_sales, m.params.as_of)


def sales_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue and units per product line."""
    m = SalesModel(spark, data_dir)
    return reports.sales_by_product_line(m.fact_sales, m.dim_products)


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per month."""
    return reports.approx_customers_by_month(SalesModel(spark, data_dir).silver_sales)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate order-value quantiles per year."""
    return reports.approx_order_value_quantiles(reports.order_summary(SalesModel(spark, data_dir).silver_sales))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of sales lines."""
    return reports.heavy_hitter_products(SalesModel(spark, data_dir).silver_sales)


# delivery files and streaming jobs

def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/ledgerloom-runs/{name}-{new_run_id()}"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_extract_lines")


def parse_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivery-file lines as typed sales rows."""
    return D.parse_delivery_lines(_lines(spark, data_dir))


def quarantine_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the malformed delivery-file lines to the quarantine table, with the reason, and return it."""
    store = TableStore(spark, _scratch(spark, "quarantine"))
    deliveries.quarantine_lines(D.quarantine_delivery_lines(_lines(spark, data_dir)), store, new_run_id())
    return store.read(deliveries.LAYER, "quarantine")


def ingest_sales_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every delivery file to the stored delivery sales table and return it."""
    store = TableStore(spark, _scratch(spark, "deliveries"))
    deliveries.apply_deliveries(_lines(spark, data_dir), store)
    return deliveries.delivered_sales(store)


def delivered_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every delivery file, and profile the columns of the stored lines from the sketches of their loads."""
    store = TableStore(spark, _scratch(spark, "delivery-profile"))
    deliveries.apply_deliveries(_lines(spark, data_dir), store)
    return profiles.profile_table(store, deliveries.LAYER, "lines")


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, corrected, resent and rejected lines of each delivery file, and its effect on total sales."""
    return deliveries.delivery_impact(_lines(spark, data_dir))


def stream_sales_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delivery upsert as a stream until the input is consumed; return the table."""
    root = _scratch(spark, "delivery-stream")
    store = TableStore(spark, f"{root}/tables")
    query = streaming.start_delivery_stream(
        spark, f"{data_dir}/sales_extract_lines.parquet", store, f"{root}/checkpoint"
    )
    streaming.run_to_end(query)
    return deliveries.delivered_sales(store, streaming.DELIVERY_LAYER)


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales lines as a stream until the input is consumed; return the silver table that it fills."""
    root = _scratch(spark, "silver-sales-stream")
    store = TableStore(spark, f"{root}/tables")
    query = streaming.start_silver_sales_stream(
        spark, f"{data_dir}/crm_sales_details.parquet", store, f"{root}/checkpoint"
    )
    streaming.run_to_end(query)
    return store.read("silver", "crm_sales_details")


def incremental_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly trend from a stream of sales lines; return the table."""
    root = _scratch(spark, "monthly-sales-stream")
    store = TableStore(spark, f"{root}/tables")
    queries = streaming.start_monthly_sales_streams(
        spark, f"{data_dir}/crm_sales_details.parquet", store, f"{root}/checkpoint"
    )
    streaming.run_to_end(queries)
    return streaming.monthly_sales_table(store)


# models

def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour clusters of buying customers by recency, frequency and spend."""
    m = SalesModel(spark, data_dir)
    return segmentation.customer_clusters(reports.customer_report(m.silver_sales, m.silver_customers, m.params.as_of))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecast for the next three months per product category."""
    m = SalesModel(spark, data_dir)
    return forecast.monthly_sales_forecast(forecast.monthly_category_revenue(m.silver_sales, m.dim_products))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for every buying customer among those they have not bought."""
    return recommendations.product_recommendations(SalesModel(spark, data_dir).silver_sales)


def resolve_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person id for all customer ids of a person."""
    return people.resolve_customers(SalesModel(spark, data_dir).dim_customers)


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of another order and expected spend of every buying customer in the next half year."""
    return people.customer_value_forecast(SalesModel(spark, data_dir).silver_sales)
