"""Storing tables: staged, validated partition replacement and appends.

Plain Parquet has no transactions, and overwriting a path that the same job
is reading destroys data. So every replacement is first written to a
staging folder under the shared checkpoint root (which also cuts the
lineage), validated, and only then swapped in with a dynamic partition
overwrite that touches just the partitions present in the new data.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.operators.ledger import require_valid
from carecall.schema import LEDGER_KEY, LEDGER_REQUIRED
from carecall.session import run_folder


def rebalanced(df: DataFrame, partition_by: tuple[str, ...] | list[str]) -> DataFrame:
    """Ask adaptive execution to size the write tasks for a partitioned write.

    The ``rebalance`` hint shuffles by the partition columns and lets AQE
    split a large partition over several tasks and merge small ones, so a
    write produces a few files per partition instead of one per task and
    partition, and a hot date still spreads over many tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


#: Folders staged on the way to the result that ``stage_result`` is making in this thread.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stage(spark: SparkSession, df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a fresh staging folder and return it read back from there."""
    path = run_folder(spark, f"stage/{job}")
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    w = rebalanced(df, partition_by).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stage_result(spark: SparkSession, make: Callable[[], DataFrame], job: str) -> DataFrame:
    """``stage`` of what ``make`` returns. The folders that ``make`` staged on the way are removed once the result is stored."""
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        df = make()
    finally:
        _on_the_way.reset(outer)
    result = stage(spark, df, job)
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return result


def stage_counted(spark: SparkSession, df: DataFrame, job: str) -> tuple[DataFrame, int]:
    """``stage``, and the number of rows, which the footers of the written files hold.

    An ``Observation`` would count them during the write, but it leaves the session unable to run Spark ML's evaluators.
    """
    staged = stage(spark, df, job)
    return staged, staged.count()


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = ("date",),
    validate_key: str | None = LEDGER_KEY,
    required: list[str] | None = None,
    stage_first: bool = True,
) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` has rows for.

    With ``validate_key`` set, the staged rows must pass the key and NOT
    NULL rules before anything at ``path`` changes. Staging is needed when
    ``df`` reads from ``path`` itself; a caller that writes what it read
    elsewhere, with no rule to check, may skip it.
    """
    if not stage_first and validate_key is None:
        (
            rebalanced(df, partition_by).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
        return
    staged = stage(spark, df, "replace")
    if validate_key is not None:
        require_valid(staged, validate_key, LEDGER_REQUIRED if required is None else required)
    (
        rebalanced(staged, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def empty_partitions(spark: SparkSession, template: DataFrame, path: str, column: str, values: list) -> None:
    """Leave the given partitions of ``path`` with no rows (Spark's writer clears them)."""
    for v in values:
        sub = f"{path}/{column}={v}"
        template.limit(0).drop(column).write.mode("overwrite").parquet(sub)


def replace_dates(spark: SparkSession, rows: DataFrame, path: str, days: list) -> None:
    """Make ``rows`` all that the ledger at ``path`` holds for ``days``.

    The rows must pass the ledger's rules before anything changes. The new
    rows are stored before dates left without rows are emptied, so a stop in
    between leaves a moved row twice rather than not at all; a rerun mends it.
    """
    staged = stage(spark, rows, "replace_dates")
    require_valid(staged)
    kept = set(dates_in(staged))
    if kept:
        replace_partitions(spark, staged, path, validate_key=None, stage_first=False)
    empty_partitions(spark, staged, path, "date", [d for d in days if d not in kept])


def append_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("date",)) -> None:
    """Append rows under their partitions; a missing table is created."""
    rebalanced(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def write_manifest(df: DataFrame, path: str) -> None:
    """Store a dial manifest partitioned by date and slot, replacing that date and slot only."""
    (
        rebalanced(df.select("uuid", "date", "slot", "phone"), ("date", "slot"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "slot")
        .parquet(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is at ``path`` (checked through the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def dates_in(df: DataFrame, column: str = "date") -> list:
    """The distinct dates of a (small) change set, for choosing partitions to rewrite."""
    return [r[0] for r in df.select(column).distinct().where(F.col(column).isNotNull()).collect()]
