"""Parse numbers more strictly than `cast`, which would accept ' 12', '+12' and '1e2'."""

from __future__ import annotations

DIGITS_PATTERN = "[0-9]+"
INTEGER_PATTERN = "-?[0-9]+"
DECIMAL_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"


def fitting(value: str, data_type: str) -> str:
    """Cast `value` to the numeric `data_type`, returning null if it overflows or is not finite."""
    cast_expr = f"try_cast({value} AS {data_type})"
    if data_type in ("float", "double"):
        return f"if(abs({cast_expr}) < double('Infinity'), {cast_expr}, NULL)"
    return cast_expr


def try_parse_number(text: str, pattern: str, data_type: str) -> str:
    """Parse `text` as `data_type`; return null unless it fully matches `pattern` and is in range."""
    return rf"if({text} RLIKE r'\A{pattern}\z', {fitting(text, data_type)}, NULL)"
