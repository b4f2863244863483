"""Parquet tables of the service, one folder or file per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and project the declared columns.

    The projection is lazy, so Catalyst still prunes unread columns at the
    scan and pushes filters into it.
    """
    df = spark.read.parquet(table_path(folder, name))
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class TableSource:
    """The service's tables under one folder."""

    spark: SparkSession
    folder: str

    def orders(self) -> DataFrame:
        return read_table(self.spark, self.folder, "delivery_orders", schemas.ORDERS)

    def users(self) -> DataFrame:
        return read_table(self.spark, self.folder, "app_users", schemas.USERS)

    def restaurants(self) -> DataFrame:
        return read_table(self.spark, self.folder, "restaurants", schemas.RESTAURANTS)

    def assignments(self) -> DataFrame:
        return read_table(self.spark, self.folder, "ab_assignments", schemas.AB_ASSIGNMENTS)

    def exports(self) -> DataFrame:
        return read_table(self.spark, self.folder, "order_exports", schemas.ORDER_EXPORTS)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
