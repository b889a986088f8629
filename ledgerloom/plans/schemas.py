"""Declared schemas of the warehouse tables.

Bronze holds typed, uncleaned copies of the six extracts; silver adds a load
timestamp and a few derived or retyped columns; gold is the star schema.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "DOUBLE": DoubleType(),
}


def _schema(*columns: tuple[str, str]) -> StructType:
    """A flat, all-nullable schema from ``(name, type)`` pairs."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns])

# Raw extracts and bronze tables, in load order. Columns bind by position.
BRONZE_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", "BIGINT"), ("cst_key", "STRING"), ("cst_firstname", "STRING"),
        ("cst_lastname", "STRING"), ("cst_marital_status", "STRING"), ("cst_gndr", "STRING"),
        ("cst_create_date", "DATE"),
    ),
    "crm_prd_info": _schema(
        ("prd_id", "BIGINT"), ("prd_key", "STRING"), ("prd_nm", "STRING"), ("prd_cost", "INT"),
        ("prd_line", "STRING"), ("prd_start_dt", "TIMESTAMP_NTZ"), ("prd_end_dt", "TIMESTAMP_NTZ"),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", "STRING"), ("sls_prd_key", "STRING"), ("sls_cust_id", "BIGINT"),
        ("sls_order_dt", "INT"), ("sls_ship_dt", "INT"), ("sls_due_dt", "INT"),
        ("sls_sales", "INT"), ("sls_quantity", "INT"), ("sls_price", "INT"),
    ),
    "erp_loc_a101": _schema(("cid", "STRING"), ("cntry", "STRING")),
    "erp_cust_az12": _schema(("cid", "STRING"), ("bdate", "DATE"), ("gen", "STRING")),
    "erp_px_cat_g1v2": _schema(
        ("id", "STRING"), ("cat", "STRING"), ("subcat", "STRING"), ("maintenance", "STRING")
    ),
}

# Silver load order (one silver table per bronze table, same names).
SILVER_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")

# Declared width of every string column in the source systems.
STRING_WIDTH = 50

# Schema of the run report returned by every layer job.
REPORT_SCHEMA = _schema(
    ("layer", "STRING"), ("table_name", "STRING"), ("rows", "BIGINT"), ("status", "STRING"),
    ("error", "STRING"), ("seconds", "DOUBLE"),
)
