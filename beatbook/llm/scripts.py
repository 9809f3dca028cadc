"""Per-character Unicode script detection."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

# Unicode script names, preceded by "None" for non-letters and "Other" for less common scripts.
SCRIPTS = (
    *(
        "None",
        "Other",
        "Latin",
        "Greek",
        "Cyrillic",
        "Armenian",
        "Hebrew",
        "Arabic",
        "Devanagari",
    ),
    *(
        "Bengali",
        "Gurmukhi",
        "Gujarati",
        "Oriya",
        "Tamil",
        "Telugu",
        "Kannada",
        "Malayalam",
    ),
    *(
        "Sinhala",
        "Thai",
        "Lao",
        "Tibetan",
        "Myanmar",
        "Georgian",
        "Hangul",
        "Ethiopic",
        "Khmer",
    ),
    *("Hiragana", "Katakana", "Han"),
)
NO_LETTER, _OTHER, _MARK = 0, 1, 255
_MAX_LETTER_CODE_POINT = 0x3FFFF


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def get_script_indices(text: str) -> np.ndarray:
    """Return each character's index in `SCRIPTS`.

    Combining marks inherit the script of the preceding character.
    """
    scripts = _build_script_table().take(to_code_points(text))
    is_mark = scripts == _MARK
    if is_mark.any():
        scripts[is_mark] = NO_LETTER
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(is_mark))))
        ]
    return scripts


@cache
def _build_script_table() -> np.ndarray:
    characters = "".join(map(chr, range(_MAX_LETTER_CODE_POINT + 1)))
    patterns = {_MARK: r"\p{M}", _OTHER: r"\p{L}"} | {
        index: rf"[\p{{Script={name}}}&&\p{{L}}]"
        for index, name in enumerate(SCRIPTS)
        if index > _OTHER
    }
    table = np.full(sys.maxunicode + 1, NO_LETTER, np.uint8)
    for index, pattern in patterns.items():
        for match in regex.finditer(f"{pattern}+", characters, regex.VERSION1):
            table[match.start() : match.end()] = index
    return table
