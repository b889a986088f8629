"""The sales warehouse as lazy DataFrames over one set of raw extracts.

``SalesModel`` reads the six raw tables from a folder of Parquet extracts (or
takes bronze DataFrames directly), and derives silver and gold from them. Each
layer is built once per model object, so a fact and the dimensions it was keyed
against always come from the same numbering.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import gold, silver
from ledgerloom.plans.params import RunParams
from ledgerloom.plans.schemas import BRONZE_SCHEMAS
from ledgerloom.sources.parquet import conform_to_schema, read_table


class SalesModel:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        params: RunParams | None = None,
        bronze: dict[str, DataFrame] | None = None,
        fact_options: dict | None = None,
    ) -> None:
        if data_dir is None and bronze is None:
            raise ValueError("give a data folder or bronze DataFrames")
        self.spark = spark
        self.data_dir = data_dir
        self.params = params or RunParams()
        self._bronze = dict(bronze or {})
        self.fact_options = dict(fact_options or {})

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        bronze: dict[str, DataFrame],
        silver: dict[str, DataFrame] | None = None,
        gold: dict[str, DataFrame] | None = None,
        params: RunParams | None = None,
    ) -> "SalesModel":
        """A model over stored tables: given layers are used as they are and only
        missing ones are derived. ``silver`` is keyed by silver table name
        (``crm_cust_info``...), ``gold`` by ``dim_customers``, ``dim_products``,
        ``fact_sales``."""
        m = cls(spark, bronze=bronze, params=params)
        names = {
            "crm_cust_info": "silver_customers",
            "crm_prd_info": "silver_products",
            "crm_sales_details": "silver_sales",
            "erp_cust_az12": "silver_demographics",
            "erp_loc_a101": "silver_locations",
            "erp_px_cat_g1v2": "silver_categories",
        }
        for table, df in (silver or {}).items():
            m.__dict__[names[table]] = df
        for table, df in (gold or {}).items():
            m.__dict__[table] = df
        return m

    def raw(self, name: str) -> DataFrame:
        """Bronze table ``name`` with its declared schema, bound by position."""
        if name not in self._bronze:
            df = read_table(self.spark, self.data_dir, name)
            self._bronze[name] = conform_to_schema(df, BRONZE_SCHEMAS[name])
        return self._bronze[name]

    # silver
    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.raw("crm_cust_info"), self.params.loaded_at)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.raw("crm_prd_info"), self.params.loaded_at)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver.silver_sales(self.raw("crm_sales_details"), self.params.loaded_at)

    @cached_property
    def silver_demographics(self) -> DataFrame:
        return silver.silver_demographics(
            self.raw("erp_cust_az12"), self.params.as_of, self.params.loaded_at
        )

    @cached_property
    def silver_locations(self) -> DataFrame:
        return silver.silver_locations(self.raw("erp_loc_a101"), self.params.loaded_at)

    @cached_property
    def silver_categories(self) -> DataFrame:
        return silver.silver_categories(self.raw("erp_px_cat_g1v2"), self.params.loaded_at)

    # gold
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.silver_customers, self.silver_demographics, self.silver_locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver_products, self.silver_categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(
            self.silver_sales, self.dim_products, self.dim_customers, **self.fact_options
        )
