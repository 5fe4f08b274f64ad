"""Full loads of individual warehouse tables directly from raw data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.periods import REPORT_DAY
from coverbook.plans.book import Book
from coverbook.plans.entities import CUSTOMERS
from coverbook.warehouse.tables import Warehouse


def load_dim_customer(
    spark: SparkSession, raw_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the customer dimension with each customer's latest cleansed record."""
    book = Book(spark, raw_base)
    warehouse = warehouse or Warehouse(spark)
    warehouse.load_dimension(book.customers, book.last_drop(CUSTOMERS))
    return warehouse.customers.read()


def load_policy_fact(
    spark: SparkSession,
    raw_base: str,
    warehouse: Warehouse | None = None,
    run_day: date = REPORT_DAY,
) -> DataFrame:
    """Overwrite the fact partition for ``run_day`` with the current state of every policy."""
    warehouse = warehouse or Warehouse(spark)
    warehouse.load_fact(Book(spark, raw_base).fact, run_day)
    return warehouse.fact_on(run_day)


def load_summary_mart(
    spark: SparkSession,
    raw_base: str,
    warehouse: Warehouse | None = None,
    run_day: date = REPORT_DAY,
) -> DataFrame:
    """Load the fact partition for ``run_day``, then its status summary with decimal amounts."""
    warehouse = warehouse or Warehouse(spark)
    warehouse.load_fact(Book(spark, raw_base).fact, run_day)
    warehouse.load_mart([run_day])
    return warehouse.mart_on(run_day)
