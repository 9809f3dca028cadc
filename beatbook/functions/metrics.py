"""SQL expressions for the published metrics.

Rounded metrics are ratios of counts, so rounding uses integer arithmetic to avoid floating-point
error. For example, 201 / 400 is an exact tie and always rounds to 0.503.
"""

from __future__ import annotations

# The safety score's weights, in hundredths, and its final divisor.
ARREST_WEIGHT = 40
CLEARANCE_WEIGHT = 60
SCORE_DIVISOR = 1000

# Caption prefixes for map markers.
MARKER_CAPTIONS = {"high": "High Arrest Rate: ", "low": "Low Arrest Rate: "}

# Age bands keyed by inclusive upper bound. The feeds encode an unknown age as 0.
AGE_BANDS = {0: "unknown", 17: "1-17", 29: "18-29", 44: "30-44", 64: "45-64"}
OLDEST_AGE_BAND = "65+"


def _divide_and_round(numerator: str, denominator: str) -> str:
    return f"((2L * {numerator} + {denominator}) div (2L * nullif({denominator}, 0)))"


def clearance_percent(cleared: str, crimes: str) -> str:
    """Return the percentage of crimes cleared to two decimals, or null if there are no crimes."""
    return f"({_divide_and_round(f'10000 * {cleared}', crimes)} / 100D)"


def weighted_safety_score(
    arrests: str,
    cleared: str,
    crimes: str,
    arrest_weight: int = ARREST_WEIGHT,
    clearance_weight: int = CLEARANCE_WEIGHT,
) -> str:
    """Return the safety score, by default round(0.4 * arrests + 0.6 * cleared / crimes, 2) / 1000.

    Null arrests count as 0, and the score is null for fewer than two crimes. Only the second
    term is normalised by the area's size, so the score mostly reflects arrest volume.
    """
    clearance_term = _divide_and_round(f"{clearance_weight} * {cleared}", crimes)
    score_hundredths = f"({arrest_weight}L * coalesce({arrests}, 0) + {clearance_term})"
    return f"if({crimes} > 1, {score_hundredths} / 100D / {SCORE_DIVISOR}, NULL)"


def arrest_ratio(arrests: str, crimes: str) -> str:
    """Return (arrests + 1) / (crimes + 1) to three decimals, treating null counts as 0."""
    numerator, denominator = (
        f"(coalesce({count}, 0) + 1)" for count in (arrests, crimes)
    )
    return f"({_divide_and_round(f'1000 * {numerator}', denominator)} / 1000D)"


def heat_weight(ratio: str) -> str:
    """Return ln(1 + ratio), so outlier cells do not dominate a heatmap. The result may exceed 1."""
    return f"log1p({ratio})"


def format_marker_caption(marker_type: str, ratio: str) -> str:
    """Format a 'high' or 'low' marker caption, rounding the ratio half-even to a whole percent."""
    return f"concat('{MARKER_CAPTIONS[marker_type]}', bigint(rint({ratio} * 100)), '%')"


def age_band(age: str) -> str:
    """Return the age band label for a valid age."""
    when_clauses = " ".join(
        f"WHEN {age} <= {max_age} THEN '{label}'"
        for max_age, label in AGE_BANDS.items()
    )
    return f"CASE {when_clauses} ELSE '{OLDEST_AGE_BAND}' END"
