"""Reading from and appending to a ledger kept in a database, through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_source(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """A query or a table from a database.

    With ``partition_column`` and bounds on a table, the read is split into
    ``num_partitions`` range queries that run in parallel, one per task; a
    ``query`` is read by one task, so keep it selective.
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if query is not None:
        return r.option("query", query).load()
    r = r.option("dbtable", table)
    if partition_column:
        r = (
            r.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return r.load()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append rows to a database table by column name, in batched inserts from every task."""
    w = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option(
        "batchsize", str(batch_size)
    )
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
