"""As-of joins: what held for a key at a given moment?

Rows and marks are put in one order of time, in which each row sees the newest
mark before it. That order is only made within a day of a key. Each day starts
with a copy of the newest mark of the days before, so even a key with a large
part of all rows is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_before(rows: DataFrame, marks: DataFrame, key: str, at: str, since: str, values: list[str]) -> DataFrame:
    """Append ``values`` and ``since`` of the newest mark of each row's key at or before ``at``.

    Of marks with the same time the greatest by ``values`` holds, null lowest;
    a mark with null values ends the one before it. Without a mark, or with a
    null key or time, the appended columns are null. Every row stays, once.
    """
    timed = marks.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    timed = timed.select(F.col(key).alias("key"), F.col(since).alias("ts"), F.struct(since, *values).alias("mark"))
    asking = rows.select(F.col(key).alias("key"), F.col(at).alias("ts"), F.struct(*rows.columns).alias("row"))
    events = asking.unionByName(timed, allowMissingColumns=True).withColumn("day", F.to_date("ts"))
    days = events.groupBy("key", "day").agg(F.max("mark").alias("mark"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("key", "day", F.last("mark", ignorenulls=True).over(earlier).alias("mark")).where("mark IS NOT NULL")
    # A row comes after all marks of its time, a carried mark has none and comes first.
    order = Window.partitionBy("key", "day").orderBy(F.col("ts").asc_nulls_first(), F.col("row").isNotNull(), "mark")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    seen = events.unionByName(carried, allowMissingColumns=True).withColumn("mark", F.last("mark", ignorenulls=True).over(so_far))
    found = [F.when(F.col("ts").isNotNull(), F.col("mark").getField(c)).alias(c) for c in (*values, since)]
    return seen.where("row IS NOT NULL").select("row.*", *found)
