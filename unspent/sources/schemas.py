"""Explicit schemas for all input tables. Schema inference is never used."""

_STUDENT_COLUMNS = {
    "student_id": "bigint",
    "join_ts": "timestamp_ntz",
    "country_code": "string",
    "acquisition_channel": "string",
    "persona": "string",
    "first_subject": "string",
}
_PAYMENT_COLUMNS = {
    "payment_id": "bigint",
    "student_id": "bigint",
    "payment_ts": "timestamp_ntz",
    "hours": "int",
    "price_per_hour_usd": "decimal(12,4)",
}
_LESSON_COLUMNS = {
    "lesson_id": "bigint",
    "student_id": "bigint",
    "booking_ts": "timestamp_ntz",
    "hours_booked": "decimal(10,2)",
}
_UPDATE_COLUMNS = {"update_id": "bigint", "changed_ts": "timestamp_ntz"}

COLUMNS = {
    "raw_students": _STUDENT_COLUMNS,
    "raw_payments": _PAYMENT_COLUMNS,
    "raw_lessons": _LESSON_COLUMNS,
    "student_updates": {**_UPDATE_COLUMNS, **_STUDENT_COLUMNS},
    "payment_updates": {**_UPDATE_COLUMNS, "is_deleted": "boolean", **_PAYMENT_COLUMNS},
    "lesson_updates": {**_UPDATE_COLUMNS, "is_deleted": "boolean", **_LESSON_COLUMNS},
    "export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "dashboard_views": {
        "view_id": "bigint",
        "month_start": "date",
        "cohort_week": "date",
        "countries": "array<string>",
        "personas": "array<string>",
        "channels": "array<string>",
        "plan_sizes": "array<double>",
    },
}

# Maps each raw table to its change feed.
UPDATE_TABLES = {
    "raw_students": "student_updates",
    "raw_payments": "payment_updates",
    "raw_lessons": "lesson_updates",
}
RAW_TABLES = tuple(UPDATE_TABLES)

# The event-time column of each raw table and change feed.
TIMESTAMP_COLUMNS = {
    "raw_students": "join_ts",
    "raw_payments": "payment_ts",
    "raw_lessons": "booking_ts",
    **dict.fromkeys(UPDATE_TABLES.values(), "changed_ts"),
}

# The documented values of each student attribute. The data may contain other values.
ACCEPTED_VALUES = {
    "country_code": (
        "ES",
        "US",
        "UK",
        "DE",
        "FR",
        "BR",
        "MX",
        "IT",
        "NL",
        "PL",
        "JP",
        "AR",
        "TR",
        "SE",
        "AU",
    ),
    "acquisition_channel": ("CRM", "Paid", "Direct & Brand", "WoM", "Other"),
    "persona": (
        "working_professional",
        "relocator",
        "exam_prepper",
        "conversationalist",
    ),
    "first_subject": (
        "english",
        "spanish",
        "french",
        "portuguese",
        "german",
        "italian",
    ),
}
STUDENT_ATTRIBUTES = tuple(ACCEPTED_VALUES)


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def get_id_column(table: str) -> str:
    """Return the table's ID column, which is always first in the schema."""
    return next(iter(COLUMNS[table]))
