"""Reusable Column expressions; all run inside the JVM with whole-stage codegen."""

from tripwright.functions.columns import (
    NULL_KEY_TEXT, TIME_TEXT, VENDOR_NAMES, VENDOR_NAMES_SHORT_MODELS, as_text, col_of, duration_hours,
    duration_minutes, epoch_millis, fill_defaults, format_time, from_epoch_millis, map_codes,
    month_of_file, parse_event_time, round_half_even, row_hash_bytes, row_hash_hex, safe_cast,
    strict_cast, surrogate_key, to_utc_instant,
)

__all__ = [
    "NULL_KEY_TEXT", "TIME_TEXT", "VENDOR_NAMES", "VENDOR_NAMES_SHORT_MODELS", "as_text", "col_of",
    "duration_hours", "duration_minutes", "epoch_millis", "fill_defaults", "format_time",
    "from_epoch_millis", "map_codes", "month_of_file", "parse_event_time", "round_half_even",
    "row_hash_bytes", "row_hash_hex", "safe_cast", "strict_cast", "surrogate_key", "to_utc_instant",
]
