"""The whole warehouse computed in batch from landed rows.

``SalesModel`` builds bronze, silver and gold lazily, as DataFrame plans over
the landed tables; nothing runs until a result is consumed. Every report and
audit is a function of these plans, so Catalyst sees one plan from the
Parquet scans to the answer and prunes columns and pushes filters end to end.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.expectations import enforce
from storeline.plans import bronze, gold, silver
from storeline.plans.entities import ENTITIES
from storeline.plans.rules import SILVER_RULES
from storeline.sources.landed import read_landed, read_landing_files


class SalesModel:
    """Bronze, silver and gold plans over the landed rows of the four entities."""

    def __init__(self, landed: dict[str, DataFrame], landing_files: DataFrame | None = None):
        self.landed = landed
        self.landing_files = landing_files

    @classmethod
    def from_landed_tables(cls, spark: SparkSession, data_dir: str) -> "SalesModel":
        landed = {name: read_landed(spark, data_dir, name) for name in ENTITIES}
        try:
            files = read_landing_files(spark, data_dir)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # the folder may hold only the entity tables
                raise
            files = None
        return cls(landed, files)

    # bronze -----------------------------------------------------------------
    def bronze(self, entity: str) -> DataFrame:
        return bronze.bronze_rows(self.landed[entity], ENTITIES[entity])

    def _silver_input(self, entity: str) -> DataFrame:
        # First-arrival dedup also removes exact repeats of a file row, so
        # silver reads the earliest file versions directly and skips the
        # separate repeat-removal shuffle that the bronze table itself needs.
        rows = bronze.first_versions(self.landed[entity])
        return rows.withColumn("ingested_at", F.current_timestamp())

    # silver -----------------------------------------------------------------
    def deduplicated(self, entity: str) -> DataFrame:
        """Silver input after dedup, before the rules."""
        return silver.deduplicated(self._silver_input(entity), entity)

    def silver(self, entity: str) -> DataFrame:
        return enforce(self.deduplicated(entity), SILVER_RULES[entity])

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self.silver("customers")

    @cached_property
    def silver_products(self) -> DataFrame:
        return self.silver("products")

    @cached_property
    def silver_orders(self) -> DataFrame:
        return self.silver("orders")

    @cached_property
    def silver_order_lines(self) -> DataFrame:
        return self.silver("order_lines")

    # gold -------------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer_rows(self.silver_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product_rows(self.silver_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date_rows(self.silver_orders)

    @cached_property
    def fact_joined(self) -> DataFrame:
        """Fact rows after the joins, before the rules."""
        return gold.fact_sales_joined(self.silver_order_lines, self.silver_orders,
                                      self.dim_customer, self.dim_product)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales_rows(self.silver_order_lines, self.silver_orders,
                                    self.dim_customer, self.dim_product)

    # sales of all customers -------------------------------------------------
    @cached_property
    def all_customers(self) -> DataFrame:
        """Key and segment of every customer, also of those whose segment is unknown."""
        return self.deduplicated("customers").select(F.col("customer_id").alias("customer_key"), "segment")

    @cached_property
    def sales_of_all_customers(self) -> DataFrame:
        """The sales fact with the lines of customers that the dimension leaves out."""
        return gold.fact_sales_rows(self.silver_order_lines, self.silver_orders,
                                    self.all_customers, self.dim_product)


class RefreshedModel(SalesModel):
    """The warehouse as a full refresh builds it: every path counts as it now stands."""

    def _silver_input(self, entity: str) -> DataFrame:
        return bronze.last_versions(self.landed[entity]).withColumn("ingested_at", F.current_timestamp())


class CorrectedModel(SalesModel):
    """The warehouse with all corrections: the last copy of every key counts, whichever file brought it."""

    def _silver_input(self, entity: str) -> DataFrame:
        return self.landed[entity].withColumn("ingested_at", F.current_timestamp())

    def deduplicated(self, entity: str) -> DataFrame:
        return silver.deduplicated(self._silver_input(entity), entity, latest=True)
