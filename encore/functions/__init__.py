"""Column expressions shared by the loads and reports."""

from encore.functions.columns import (
    batch_date,
    bounded_text,
    default_if_blank,
    epoch_ms_to_instant,
    epoch_ms_to_second,
    is_blank,
    text_to_double,
    user_id,
    weekday_name,
)

__all__ = [
    "batch_date",
    "bounded_text",
    "default_if_blank",
    "epoch_ms_to_instant",
    "epoch_ms_to_second",
    "is_blank",
    "text_to_double",
    "user_id",
    "weekday_name",
]
