"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_start(df: DataFrame, group: str, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the row's group.

    ``part`` is a number that splits each group into consecutive ranges of the order, so no task holds
    a whole group: the ranges' totals are summed up first, then the rows inside each range. ``df``
    must give the same rows each time it is read (a stored table).
    """
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    bases = df.groupBy(group, part).agg(F.sum(value).alias("_total")).select(
        F.col(group).alias("_group"), F.col(part).alias("_part"), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base")
    )
    return (
        df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(bases, F.col(group).eqNullSafe(F.col("_group")) & (F.col(part) == F.col("_part")))
        .withColumn(name, F.col(name) + F.col("_base"))
        .drop("_group", "_part", "_base")
    )
