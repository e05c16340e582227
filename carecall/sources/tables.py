"""Reading the programme's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecall.schema import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not fit the schema a job declares for it."""


class TableStore:
    """The folder that holds the programme's tables, one Parquet dataset per table.

    ``layout`` turns a folder and a table name into a path; the default reads
    ``<folder>/<name>.parquet``, which may be a file or a folder of files
    (partitioned by ``date`` for the ledger, for instance).
    """

    def __init__(self, spark: SparkSession, folder: str, layout: str = "{folder}/{name}.parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.layout = layout

    def path(self, name: str) -> str:
        return self.layout.format(folder=self.folder, name=name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table with its declared schema, so no type is inferred from the files."""
        schema = schema or TABLE_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_checked(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table and fail unless every file carries exactly the declared columns and types.

        The merged schema of all files shows surplus columns and other types. A column that some file lacks
        reads as null there, so the files in which a column has no value at all are counted out in one pass
        over the table, and only their own schemas are looked at one by one.
        """
        schema = schema or TABLE_SCHEMAS[name]
        merged = self.spark.read.option("mergeSchema", "true").parquet(self.path(name))
        check_schema(merged.schema, schema, name)
        table = self.read(name, schema)
        filled = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in schema.names])
        for row in filled.where(F.least(*schema.names) == 0).select("file").toLocalIterator():
            check_schema(self.spark.read.parquet(row["file"]).schema, schema, row["file"])
        return table

    def register_views(self, names: list[str]) -> None:
        """Register tables as temporary views under their own names, for SQL."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)


def check_schema(found: T.StructType, declared: T.StructType, what: str = "table") -> None:
    """Raise SchemaMismatch unless ``found`` has the declared names and types, in any order."""
    have = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = [n for n in want if n not in have]
    extra = [n for n in have if n not in want]
    wrong = [f"{n}: {have[n].simpleString()} != {t.simpleString()}" for n, t in want.items() if n in have and have[n] != t]
    if missing or extra or wrong:
        raise SchemaMismatch(f"{what} does not fit its schema: missing={missing} extra={extra} wrong={wrong}")
