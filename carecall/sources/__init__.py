"""Sources: tables, dial receipts, the webhook log, the audio catalogue and SQL."""
from carecall.sources.jdbc import jdbc_append, jdbc_source
from carecall.sources.receipts import receipt_entries
from carecall.sources.sql import sql_source
from carecall.sources.tables import SchemaMismatch, TableStore, check_schema

__all__ = [
    "SchemaMismatch", "TableStore", "check_schema",
    "jdbc_append", "jdbc_source", "receipt_entries", "sql_source",
]
