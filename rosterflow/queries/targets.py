"""Scratch tables and warehouses used as write targets, so queries never modify real data."""

import uuid

from pyspark.sql import SparkSession

from rosterflow.scratch import scratch_path
from rosterflow.sources.jdbc import JdbcWarehouse, embedded_warehouse
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.parquet import read_table
from rosterflow.sources.warehouse import CUSTOMERS, LakeWarehouse, Warehouse

JDBC_URL_SETTING = "spark.rosterflow.jdbcUrl"


def create_stored_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Load the stored customers into a new keyed table in a scratch folder."""
    table = KeyedTable(spark, scratch_path(spark, "customers"))
    table.replace(read_table(spark, data_dir, "stored_customers"))
    return table


def create_scratch_lake(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch folder."""
    return LakeWarehouse(spark, scratch_path(spark, "warehouse"))


def create_scratch_database(spark: SparkSession) -> tuple[JdbcWarehouse, str]:
    """Return a JDBC warehouse and an unused customer table name.

    If ``JDBC_URL_SETTING`` is set, use that database, where the table is not dropped afterwards. Otherwise, create a
    new embedded database.
    """
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return JdbcWarehouse(spark, url), f"{CUSTOMERS}_{uuid.uuid4().hex[:12]}"
    return embedded_warehouse(spark), CUSTOMERS
