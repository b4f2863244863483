"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from orderlens.plans.storage import base_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    Later steps then survive lost executors without computing it again, and
    Spark knows its size when it chooses how to join it.
    """
    spark = df.sparkSession
    path = f"{base_dir(spark)}/orderlens-llm/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
