"""SQL expressions for validating and parsing individual CSV lines.

A field is either unquoted, with no commas or quotes, or fully quoted with inner quotes doubled.
These expressions let a load reject anything else. `from_csv` would guess how to repair malformed
input, and a stray line break in one record causes it to misparse the next.
"""

from __future__ import annotations

from collections.abc import Mapping

from beatbook.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, fitting

# Possessive quantifiers prevent backtracking, keeping match time linear in the line length.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD_PATTERN = '[^,"]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'

_NUMERIC_FIELD_PATTERNS = {
    data_type: f'(?:{pattern}|"(?:{pattern})?"|)'
    for data_type, pattern in {
        "int": INTEGER_PATTERN,
        "bigint": INTEGER_PATTERN,
        "double": DECIMAL_PATTERN,
    }.items()
}


def is_well_formed(line: str, num_fields: int | None = None) -> str:
    """Check that a line is correctly quoted and, if specified, has exactly `num_fields` fields."""
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    return rf"({line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z')"


def split_fields(line: str) -> str:
    """Split a well-formed line into a field array, stripping outer quotes. See `unescape_field`."""
    return f"""regexp_extract_all(concat({line}, ','), '"?((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?,', 1)"""


def unescape_field(field: str) -> str:
    """Unescape the doubled quotes in a field returned by `split_fields`."""
    return f"""replace({field}, '""', '"')"""


def parse_strict_record(line: str, columns: Mapping[str, str]) -> str:
    """Parse a line into a struct of string and numeric `columns`, with empty fields as null.

    The result is null if the line is malformed, or if any number is not in plain decimal notation
    or overflows its type.
    """
    field_exprs, cast_checks = [], []
    for index, (name, data_type) in enumerate(columns.items()):
        field = f"fields[{index}]"
        value = (
            unescape_field(field)
            if data_type == "string"
            else fitting(field, data_type)
        )
        field_exprs.append(f"if({field} = '', NULL, {value}) AS {name}")
        if data_type != "string":
            cast_checks.append(f"({field} = '' OR {value} IS NOT NULL)")
    is_valid = " AND ".join(["fields IS NOT NULL", *cast_checks])
    record = f"if({is_valid}, struct({', '.join(field_exprs)}), NULL)"

    pattern = ",".join(
        _NUMERIC_FIELD_PATTERNS.get(data_type, _FIELD_PATTERN)
        for data_type in columns.values()
    )
    fields = rf"if({line} RLIKE r'\A{pattern}\z', {split_fields(line)}, NULL)"
    # The lambda splits the line only once and keeps the casts out of the whole-stage codegen
    # method, which would otherwise be too large for the JVM to compile.
    return f"transform(array({fields}), fields -> {record})[0]"
