"""Explicit schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

DURATION = T.DecimalType(18, 3)

# The call ledger: one row per candidate per day, 27 columns, key uuid.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("pid", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("actual_call", T.BooleanType()),
        T.StructField("morning_answer", T.BooleanType()),
        T.StructField("morning_endstatus", T.StringType()),
        T.StructField("morning_duration", DURATION),
        T.StructField("afternoon_answer", T.BooleanType()),
        T.StructField("afternoon_endstatus", T.StringType()),
        T.StructField("afternoon_duration", DURATION),
        T.StructField("phone", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("curr_call", T.StringType()),
        T.StructField("morning_endtime", T.TimestampType()),
        T.StructField("afternoon_endtime", T.TimestampType()),
        T.StructField("morning_audio_file_name", T.StringType()),
        T.StructField("morning_audio_file_existed", T.BooleanType()),
        T.StructField("phone_type", T.StringType()),
        T.StructField("afternoon_audio_file_name", T.StringType()),
        T.StructField("afternoon_audio_file_existed", T.BooleanType()),
        T.StructField("morning_at_queue_status", T.StringType()),
        T.StructField("afternoon_at_queue_status", T.StringType()),
        T.StructField("morning_at_queued", T.BooleanType()),
        T.StructField("afternoon_at_queued", T.BooleanType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Columns the ledger declares NOT NULL, in declaration order.
LEDGER_REQUIRED = [
    "uuid", "pid", "date", "call_type", "site", "language",
    "actual_call", "morning_answer", "phone", "curr_call", "phone_type",
]
LEDGER_KEY = "uuid"

# Columns fixed when a row is planned; callbacks and receipts never change them.
LEDGER_IDENTITY = [
    "uuid", "pid", "date", "call_type", "site", "language",
    "actual_call", "phone", "note", "curr_call", "phone_type",
]

SLOTS = ("morning", "afternoon")
# Per-slot column suffixes, grouped by the event that writes them.
QUEUE_FIELDS = ("at_queued", "at_queue_status")
AUDIO_FIELDS = ("audio_file_name", "audio_file_existed")
OUTCOME_FIELDS = ("answer", "endstatus", "duration", "endtime")

# The webhook log as received: the provider's form fields plus arrival order.
CALLBACK_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("isActive", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("callerNumber", T.StringType()),
        T.StructField("callSessionState", T.StringType()),
        T.StructField("durationInSeconds", T.StringType()),
        T.StructField("sessionId", T.StringType()),
    ]
)
CALLBACK_COLUMNS = [f.name for f in CALLBACK_SCHEMA.fields]

RECEIPT_ENTRY = T.StructType(
    [T.StructField("phoneNumber", T.StringType()), T.StructField("status", T.StringType())]
)
# One row per dial request sent to the voice provider, with its response.
RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("slot", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("numbers", T.ArrayType(T.StringType())),
        T.StructField("errorMessage", T.StringType()),
        T.StructField("client_error", T.StringType()),
        T.StructField("entries", T.ArrayType(RECEIPT_ENTRY)),
    ]
)

PATIENT_SCHEMA = T.StructType(
    [
        T.StructField("pid", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("langpref", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("phoneowner", T.StringType()),
        T.StructField("b_phoneconsent", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_detail", T.StringType()),
        T.StructField("movement_detail", T.StringType()),
        T.StructField("nvdate", T.DateType()),
    ]
)
ENROLMENT_SCHEMA = T.StructType(
    [T.StructField("pid", T.StringType()), T.StructField("enr_week", T.IntegerType())]
)
ASSIGNMENT_SCHEMA = T.StructType(
    [T.StructField("pid", T.StringType()), T.StructField("receivecalls", T.BooleanType())]
)
AUDIO_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modificationTime", T.TimestampType()),
    ]
)
DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("not_null", T.BooleanType()),
    ]
)

# Database column types of the data dictionary and the Spark type each maps to.
DICTIONARY_TYPES = {
    "uuid": T.StringType(),
    "text": T.StringType(),
    "date": T.DateType(),
    "bool": T.BooleanType(),
    "numeric": DURATION,
    "timestamptz": T.TimestampType(),
}

TABLE_SCHEMAS = {
    "patients": PATIENT_SCHEMA,
    "enrolments": ENROLMENT_SCHEMA,
    "assignments": ASSIGNMENT_SCHEMA,
    "calls": LEDGER_SCHEMA,
    "dial_receipts": RECEIPT_SCHEMA,
    "callbacks": CALLBACK_SCHEMA,
    "audio_listing": AUDIO_LISTING_SCHEMA,
    "column_dictionary": DICTIONARY_SCHEMA,
}
