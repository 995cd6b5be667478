"""Column expressions used by the operators; all run JVM-side."""

from hostwatch.functions.casts import to_float, to_int, to_long
from hostwatch.functions.json import decode_json, is_json_object, json_field_text, payload_text, quote_bare_numbers, set_json_field
from hostwatch.functions.time import format_utc, parse_utc, parse_zoned, seconds_between, utc_date, utc_hour, utc_minute

__all__ = [
    "decode_json", "format_utc", "is_json_object", "json_field_text", "parse_utc", "parse_zoned",
    "payload_text", "quote_bare_numbers", "seconds_between", "set_json_field",
    "to_float", "to_int", "to_long", "utc_date", "utc_hour", "utc_minute",
]
