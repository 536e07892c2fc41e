"""Column expressions shared by the operators and jobs."""

from strata.functions.records import (
    REQUIRED_FIELDS,
    field,
    fields_of,
    is_blank,
    is_object,
    object_keys_text,
)
from strata.functions.dates import (
    calendar_days,
    is_run_date_key,
    run_date_key,
    snapshot_key,
    snapshot_key_date,
)

__all__ = [
    "REQUIRED_FIELDS",
    "field",
    "fields_of",
    "is_blank",
    "is_object",
    "object_keys_text",
    "calendar_days",
    "is_run_date_key",
    "run_date_key",
    "snapshot_key",
    "snapshot_key_date",
]
