"""SQL expressions for normalising free text."""

from __future__ import annotations

import string


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters only, so results are independent of locale and Unicode version.

    Pure ASCII text, the common case, uses the much faster built-in `upper`.
    """
    translate_expr = (
        f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    return f"if(octet_length({text}) = length({text}), upper({text}), {translate_expr})"


def address_key(address: str) -> str:
    """Normalise an address's spacing and ASCII case, returning null if it is blank."""
    normalised = f"regexp_replace(trim({ascii_upper(address)}), '  +', ' ')"
    return f"if(trim({address}) = '', NULL, {normalised})"


def distinct_words(text: str) -> str:
    """Split `text` on spaces into sorted, distinct, non-empty tokens. Null gives an empty array."""
    return f"sort_array(array_distinct(array_remove(split(coalesce({text}, ''), ' '), '')))"


def literal(value: str | float) -> str:
    """Format a Python string or number as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)
