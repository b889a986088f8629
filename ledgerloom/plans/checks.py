"""Named data-quality checks of the sales warehouse and their summaries.

Each check returns the offending rows (empty passes). The summaries count what all
checks find, in one lazy DataFrame that reads each table once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import match_key, remove_separators
from ledgerloom.functions.vocab import decode
from ledgerloom.operators import profile, quality
from ledgerloom.operators.joins import find_orphans, matching_keys
from ledgerloom.plans import vocabularies as V
from ledgerloom.plans.gold import fact_columns
from ledgerloom.plans.model import SalesModel
from ledgerloom.plans.params import OLDEST_BIRTHDATE
from ledgerloom.plans.schemas import BRONZE_SCHEMAS, STRING_WIDTH

SILVER_PRODUCT_COLUMNS = (
    "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt",
)


# silver and bronze checks

def customer_id_check(m: SalesModel) -> DataFrame:
    """Customer ids of silver customers that repeat or are NULL."""
    return quality.check_primary_key(m.silver_customers, ["cst_id"])


def product_id_check(m: SalesModel) -> DataFrame:
    """Version ids of silver products that repeat or are NULL."""
    return quality.check_primary_key(m.silver_products, ["prd_id"])


def product_name_whitespace(m: SalesModel) -> DataFrame:
    """Silver product versions whose name has leading or trailing spaces."""
    return quality.check_whitespace(m.silver_products, ["prd_nm"]).select(*SILVER_PRODUCT_COLUMNS)


def negative_cost_check(m: SalesModel) -> DataFrame:
    """Silver product versions with a negative or missing cost."""
    return quality.check_non_negative(m.silver_products, "prd_cost").select(
        "prd_id", "prd_key", "prd_cost"
    )


def validity_range_check(m: SalesModel) -> DataFrame:
    """Silver product versions whose validity ends before it starts."""
    return quality.check_validity_range(m.silver_products, "prd_start_dt", "prd_end_dt").select(
        *SILVER_PRODUCT_COLUMNS
    )


def sales_int_date_check(m: SalesModel) -> DataFrame:
    """Raw due dates that cannot be a yyyyMMdd date in the accepted range."""
    return quality.check_int_dates(m.raw("crm_sales_details"), "sls_due_dt")


def sales_date_order_check(m: SalesModel) -> DataFrame:
    """Raw sales lines ordered after they were shipped or due."""
    return quality.check_date_order(
        m.raw("crm_sales_details"), "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]
    )


def sales_amount_check(m: SalesModel) -> DataFrame:
    """Raw sales lines with missing, non-positive or inconsistent money values."""
    return quality.check_amounts(m.raw("crm_sales_details"), "sls_sales", "sls_quantity", "sls_price")


def birthdate_bounds_check(m: SalesModel) -> DataFrame:
    """Distinct raw birth dates that are implausibly old or in the future."""
    return quality.check_date_bounds(m.raw("erp_cust_az12"), "bdate", OLDEST_BIRTHDATE, m.params.as_of)


def silver_birthdate_check(m: SalesModel) -> DataFrame:
    """Distinct silver birth dates still out of bounds after cleaning."""
    return quality.check_date_bounds(m.silver_demographics, "bdate", OLDEST_BIRTHDATE, m.params.as_of)


def gender_mapping_preview(m: SalesModel) -> DataFrame:
    """Distinct raw ERP gender values next to their clean label."""
    return quality.preview_mapping(
        m.raw("erp_cust_az12"), "gen", lambda c: decode(c, V.ERP_GENDER), raw_name="gen_raw"
    )


def location_key_preview(m: SalesModel) -> DataFrame:
    """ERP location keys without separators next to the raw country, every row."""
    return m.raw("erp_loc_a101").select(remove_separators("cid").alias("cid"), "cntry")


def code_value_profile(m: SalesModel) -> DataFrame:
    """Distinct values of the coded columns after cleaning (maintenance as delivered)."""
    sources = [
        ("crm_cust_info", "cst_marital_status", m.silver_customers),
        ("crm_cust_info", "cst_gndr", m.silver_customers),
        ("crm_prd_info", "prd_line", m.silver_products),
        ("erp_cust_az12", "gen", m.silver_demographics),
        ("erp_loc_a101", "cntry", m.silver_locations),
        ("erp_px_cat_g1v2", "maintenance", m.raw("erp_px_cat_g1v2")),
    ]
    parts = [
        df.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).alias("value")
        ).distinct()
        for table, col, df in sources
    ]
    return _union(parts)


def country_values_sorted(m: SalesModel) -> DataFrame:
    """Distinct silver countries in ascending binary order."""
    return quality.sorted_report(quality.distinct_values(m.silver_locations, ["cntry"]), ["cntry"])


def used_category_ids(m: SalesModel) -> DataFrame:
    """Raw category ids that some silver product version refers to."""
    return matching_keys(m.raw("erp_px_cat_g1v2"), "id", m.silver_products, "cat_id")


def category_whitespace(m: SalesModel) -> DataFrame:
    """Raw category rows with padded names or maintenance flag."""
    return quality.check_whitespace(m.raw("erp_px_cat_g1v2"), ["cat", "subcat", "maintenance"])


def customer_name_whitespace(m: SalesModel) -> DataFrame:
    """Raw CRM customers whose first or last name is padded."""
    return quality.check_whitespace(m.raw("crm_cust_info"), ["cst_firstname", "cst_lastname"])


def gender_source_comparison(m: SalesModel) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender) triples, sorted."""
    c = m.silver_customers.select("cst_key", "cst_gndr")
    # Only distinct triples are reported, so repeated ERP rows of one customer
    # are reduced before the join.
    d = m.silver_demographics.select(match_key("cid").alias("_dk"), "gen").distinct()
    joined = c.join(d, match_key(c["cst_key"]) == d["_dk"], "left")
    return quality.compare_sources(joined, "cst_gndr", "gen", "new_gen")


def customer_match_coverage(m: SalesModel) -> DataFrame:
    """Customers counted by their number of matching demographics and location rows."""

    def matches(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select(match_key("cid").alias("_k"))
            .where(F.col("_k").isNotNull())
            .groupBy("_k")
            .agg(F.count(F.lit(1)).alias(name))
        )

    d = matches(m.silver_demographics, "_d").withColumnRenamed("_k", "_dk")
    loc = matches(m.silver_locations, "_l").withColumnRenamed("_k", "_lk")
    c = m.silver_customers.select(match_key("cst_key").alias("_ck"))
    joined = c.join(d, c["_ck"] == d["_dk"], "left").join(loc, c["_ck"] == loc["_lk"], "left")
    return (
        joined.select(
            F.coalesce("_d", F.lit(0)).cast("long").alias("demographics_matches"),
            F.coalesce("_l", F.lit(0)).cast("long").alias("location_matches"),
        )
        .groupBy("demographics_matches", "location_matches")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def string_width_violations(m: SalesModel) -> DataFrame:
    """Raw string values longer than the declared width, one row per row and column."""
    parts = [
        profile.long_strings(m.raw(table), table, STRING_WIDTH) for table in BRONZE_SCHEMAS
    ]
    return _union(parts)


def duplicate_sales_lines(m: SalesModel) -> DataFrame:
    """Raw sales lines delivered more than once, with their number of copies."""
    return quality.duplicate_rows(m.raw("crm_sales_details"), "copies")


def column_profile(m: SalesModel) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every raw column."""
    return _union([profile.profile_columns(m.raw(t), t) for t in BRONZE_SCHEMAS])


# gold checks

def dim_customer_key_unique(m: SalesModel) -> DataFrame:
    """Customer surrogate keys held by more than one row."""
    return quality.check_unique(m.dim_customers, ["customer_key"])


def dim_product_key_unique(m: SalesModel) -> DataFrame:
    """Product surrogate keys held by more than one row."""
    return quality.check_unique(m.dim_products, ["product_key"])


def dim_customer_id_duplicates(m: SalesModel) -> DataFrame:
    """Customer ids on several dimension rows (ERP fan-out)."""
    return quality.check_unique(m.dim_customers, ["customer_id"])


def dim_product_number_duplicates(m: SalesModel) -> DataFrame:
    """Product numbers on several dimension rows (shared short keys, repeated categories)."""
    return quality.check_unique(m.dim_products, ["product_number"])


def orphan_fact_products(m: SalesModel) -> DataFrame:
    """Fact rows with no current product, with the details of their customer rows."""
    lines = find_orphans(m.silver_sales, match_key("sls_prd_key"), m.dim_products, match_key("product_number"))
    details = ["customer_id", "customer_number", "first_name", "last_name", "country"]
    known = lines.join(m.dim_customers.select("customer_key", *details), F.col("sls_cust_id") == F.col("customer_id"), "left")
    return fact_columns(known.withColumn("product_key", F.lit(None).cast("long")), *details)


def orphan_fact_customers(m: SalesModel) -> DataFrame:
    """Fact rows with no known customer, with the details of their product row."""
    lines = find_orphans(m.silver_sales, F.col("sls_cust_id"), m.dim_customers, F.col("customer_id"))
    details = ["product_number", "product_name"]
    products = m.dim_products.select("product_key", *details)
    known = lines.join(products, match_key("sls_prd_key") == match_key("product_number"), "left")
    return fact_columns(known.withColumn("customer_key", F.lit(None).cast("long")), *details)


# summaries

SILVER_CHECKS: dict[str, Callable[[SalesModel], DataFrame]] = {
    "customer_id_check": customer_id_check,
    "product_id_check": product_id_check,
    "product_name_whitespace": product_name_whitespace,
    "negative_cost_check": negative_cost_check,
    "validity_range_check": validity_range_check,
    "sales_int_date_check": sales_int_date_check,
    "sales_date_order_check": sales_date_order_check,
    "sales_amount_check": sales_amount_check,
    "birthdate_bounds_check": birthdate_bounds_check,
    "silver_birthdate_check": silver_birthdate_check,
    "category_whitespace": category_whitespace,
}

GOLD_CHECKS: dict[str, Callable[[SalesModel], DataFrame]] = {
    "dim_customer_key_unique": dim_customer_key_unique,
    "dim_product_key_unique": dim_product_key_unique,
    "dim_customer_id_duplicates": dim_customer_id_duplicates,
    "dim_product_number_duplicates": dim_product_number_duplicates,
    "orphan_fact_products": orphan_fact_products,
    "orphan_fact_customers": orphan_fact_customers,
}


def _summary(counts: list[DataFrame]) -> DataFrame:
    return _union(counts).withColumn("passed", F.col("offending_rows") == 0)


def silver_quality_report(m: SalesModel) -> DataFrame:
    """Counts of the bronze and silver checks over one load: ``check_name``, ``offending_rows``, ``passed``."""
    implausible = quality.out_of_bounds("bdate", OLDEST_BIRTHDATE, m.params.as_of)
    products = {
        "product_name_whitespace": quality.padded(["prd_nm"]),
        "negative_cost_check": quality.negative_or_missing("prd_cost"),
        "validity_range_check": quality.ends_before_start("prd_start_dt", "prd_end_dt"),
    }
    sales = {
        "sales_int_date_check": quality.bad_int_date("sls_due_dt"),
        "sales_date_order_check": quality.out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
        "sales_amount_check": quality.bad_amounts("sls_sales", "sls_quantity", "sls_price"),
    }
    categories = {"category_whitespace": quality.padded(["cat", "subcat", "maintenance"])}
    return _summary([
        quality.count_offences(m.silver_customers, primary={"customer_id_check": "cst_id"}),
        quality.count_offences(m.silver_products, products, primary={"product_id_check": "prd_id"}),
        quality.count_offences(m.raw("crm_sales_details"), sales),
        quality.count_offences(m.raw("erp_cust_az12"), values={"birthdate_bounds_check": ("bdate", implausible)}),
        quality.count_offences(m.silver_demographics, values={"silver_birthdate_check": ("bdate", implausible)}),
        quality.count_offences(m.raw("erp_px_cat_g1v2"), categories),
    ])


def gold_quality_report(m: SalesModel) -> DataFrame:
    """Counts of the gold key and referential checks over one load.

    A line without a product or customer has no surrogate key in the fact.
    """
    customers = {"dim_customer_key_unique": "customer_key", "dim_customer_id_duplicates": "customer_id"}
    products = {"dim_product_key_unique": "product_key", "dim_product_number_duplicates": "product_number"}
    orphans = {"orphan_fact_products": F.col("product_key").isNull(), "orphan_fact_customers": F.col("customer_key").isNull()}
    return _summary([
        quality.count_offences(m.dim_customers, unique=customers),
        quality.count_offences(m.dim_products, unique=products),
        quality.count_offences(m.fact_sales, orphans),
    ])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
