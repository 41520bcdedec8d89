"""Column expressions: the per-row rules of the jobs, written as native Spark expressions."""

from supportlens.functions.text import NA_TOKENS, WHITESPACE_CLASS, na_to_null, py_strip, is_blank, digits_order
from supportlens.functions.durations import ttc_seconds_expr, with_ttc_seconds
from supportlens.functions.dates import created_ts_expr, week_start, title_time_expr, english_date, ntz_literal, with_created_ts
from supportlens.functions.replies import clean_reply, reply_json, reply_is_object, reply_field, parse_error_reason, with_parsed_reply
from supportlens.functions.mime import mime_raw
from supportlens.functions.ids import stable_id

__all__ = [
    "NA_TOKENS", "WHITESPACE_CLASS", "na_to_null", "py_strip", "is_blank", "digits_order",
    "ttc_seconds_expr", "with_ttc_seconds", "with_created_ts", "created_ts_expr", "week_start", "title_time_expr", "english_date", "ntz_literal",
    "clean_reply", "reply_json", "reply_is_object", "reply_field", "parse_error_reason", "with_parsed_reply",
    "mime_raw", "stable_id",
]
