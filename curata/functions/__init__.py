"""Scalar ``Column`` expressions used across the library."""

from curata.functions.codes import (
    ADULT_VISITS, DEV_VISITS, ETHNIC_CODES, EVENT_CODES, RACE_CODES, SEX_CODES, event_code, map_literal, recode,
)
from curata.functions.dates import (
    age_months, age_years, day_diff, null_sentinels, outside_grace, parse_date, parse_datetime, quarter_before,
)
from curata.functions.ids import (
    blank_to_null, cohort_of, has_flag, id_head, id_tail, is_blank, is_test_account, make_pin, norm_pin,
    normalize_ksads_id, pin_parts, split_id, token, visit_to_event,
)
from curata.functions.numbers import percent, round_even, row_sum, shift_outlier, to_number, top_code
from curata.functions.text import (
    clean_text, concat_reasons, contains_ci, normalize_height, remove_all_ws, remove_line_breaks, strip_ws,
)

__all__ = [
    "ADULT_VISITS", "DEV_VISITS", "ETHNIC_CODES", "EVENT_CODES", "RACE_CODES", "SEX_CODES", "event_code",
    "map_literal", "recode", "age_months", "age_years", "day_diff", "null_sentinels", "outside_grace", "parse_date",
    "parse_datetime", "quarter_before", "blank_to_null", "cohort_of", "has_flag", "id_head", "id_tail", "is_blank",
    "is_test_account", "make_pin", "norm_pin", "normalize_ksads_id", "pin_parts", "split_id", "token",
    "visit_to_event", "percent", "round_even", "row_sum", "shift_outlier", "to_number", "top_code", "clean_text",
    "concat_reasons", "contains_ci", "normalize_height", "remove_all_ws", "remove_line_breaks", "strip_ws",
]
