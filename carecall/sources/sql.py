"""Running SQL text or a SQL file over registered views."""

from __future__ import annotations

from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SQL_DIR = Path(__file__).resolve().parent.parent / "sql"


def sql_source(
    spark: SparkSession,
    query_file: str | None = None,
    query_text: str | None = None,
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement given as a file or as text; the file wins if both are given.

    A relative file name is looked up in the package's ``sql`` folder. Named
    parameters (``:as_of``) are bound from ``args``, so values never need to
    be pasted into the text.
    """
    if query_file is None and query_text is None:
        raise ValueError("give query_file or query_text")
    if query_file is not None:
        path = Path(query_file)
        if not path.is_absolute() and not path.exists():
            path = SQL_DIR / path
        query_text = path.read_text()
    return spark.sql(query_text, args=args or None)
