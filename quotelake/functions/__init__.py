"""Column expressions shared by the operators (all built-in, JVM-side)."""

from quotelake.functions.columns import (
    CORE_FIELDS,
    all_present,
    coin_id,
    day_date,
    day_key,
    days_between_keys,
    label,
    nan_free_price,
    rounded,
)

__all__ = [
    "CORE_FIELDS",
    "all_present",
    "coin_id",
    "day_date",
    "day_key",
    "days_between_keys",
    "label",
    "nan_free_price",
    "rounded",
]
