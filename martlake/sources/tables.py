"""Readers for the warehouse's input tables stored as Parquet.

A folder holds one ``<name>.parquet`` per input: ``app_log`` (behaviour events),
``log_lines`` (raw collector lines), ``db_changes`` (captured row changes),
``table_process`` (routing rule changes), ``order_info``, ``order_detail`` and
``payment_info``.  Reads are lazy, so Spark prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_LOG = "app_log"
LOG_LINES = "log_lines"
DB_CHANGES = "db_changes"
TABLE_PROCESS = "table_process"
ORDER_INFO = "order_info"
ORDER_DETAIL = "order_detail"
PAYMENT_INFO = "payment_info"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


class Inputs:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def app_log(self) -> DataFrame:
        return self.table(APP_LOG)

    @property
    def log_lines(self) -> DataFrame:
        return self.table(LOG_LINES)

    @property
    def db_changes(self) -> DataFrame:
        return self.table(DB_CHANGES)

    @property
    def table_process(self) -> DataFrame:
        return self.table(TABLE_PROCESS)

    @property
    def order_info(self) -> DataFrame:
        return self.table(ORDER_INFO)

    @property
    def order_detail(self) -> DataFrame:
        return self.table(ORDER_DETAIL)

    @property
    def payment_info(self) -> DataFrame:
        return self.table(PAYMENT_INFO)
