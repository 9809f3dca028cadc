"""Numeric array literals for query plans."""

from __future__ import annotations

import json


def array_literal(values: list, array_type: str) -> str:
    """Encode a list as a single constant of type `array_type`.

    Unlike per-element literals, it is not inlined in the generated code, so a loop that only
    changes the values compiles its plan once.
    """
    return f"from_json('{json.dumps(values)}', '{array_type}')"
