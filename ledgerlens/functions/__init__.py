"""Column expressions: the integer rule, UTC calendar parts and labels."""

from ledgerlens.functions.columns import (
    INTEGER_PATTERN,
    MAX_TIMESTAMP,
    WEI_TYPE,
    bounded_timestamp,
    month_key,
    month_label,
    month_number_index,
    parse_month_key,
    to_bigint,
    to_boolean,
    to_decimal,
    utc_date,
    utc_month,
    utc_year,
    valid_timestamp,
)

__all__ = [
    "INTEGER_PATTERN",
    "MAX_TIMESTAMP",
    "WEI_TYPE",
    "bounded_timestamp",
    "month_key",
    "month_label",
    "month_number_index",
    "parse_month_key",
    "to_bigint",
    "to_boolean",
    "to_decimal",
    "utc_date",
    "utc_month",
    "utc_year",
    "valid_timestamp",
]
