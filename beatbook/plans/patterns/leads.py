"""Leads for open cases: cleared crimes of the same offence and area with the most similar MO codes.

The similarity join compares distinct MO code sets once per period, rather than individual reports.
Two sets are candidates only if they share one of their rarest codes, which holds for all pairs that
meet the similarity threshold (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Skewed codes
are salted to spread them across tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.text import distinct_words
from beatbook.operators.grid import to_period_index, explode_to_periods
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import lookup_join, salted_lookup_join
from beatbook.plans.curation.tables import read_curated_feeds
from beatbook.sources.scratch import materialize

_PROFILE_KEYS = ["area_name", "crm_cd", "methods"]
_CASE_KEYS = [*_PROFILE_KEYS, "day"]
_BLOCKING_KEYS = ["area_name", "crm_cd", "period", "code"]

# Target number of open-case code sets per salt bucket within a blocking key.
_LANE_SETS = 1_024


def find_leads(
    crimes: DataFrame,
    max_leads: int = 3,
    days: int = 365,
    min_shared: int = 2,
    min_similarity: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Return up to `max_leads` leads for each curated crime where `was_arrested` is false.

    A lead is a cleared crime with the same area and offence, at most `days` days apart, with at
    least `min_shared` shared MO codes and a Jaccard `similarity` of at least `min_similarity`.
    Leads are ranked (`place`) by highest similarity, then smallest time gap, then lowest report
    number. Crimes with a null area, offence or time are excluded from both sides.
    """
    if min(max_leads, days, min_shared) < 1:
        raise ValueError("leads, days and min_shared must be positive")
    reports = materialize(
        crimes.dropna(subset=["area_name", "crm_cd", "datetime_occ"])
        .selectExpr("*", f"{distinct_words('mocodes')} AS codes")
        .filter(f"size(codes) >= {min_shared}")
        .selectExpr(
            *(
                "dr_no",
                "was_arrested",
                "area_name",
                "crm_cd",
                "array_join(codes, ' ') AS methods",
            ),
            "unix_date(date(datetime_occ)) AS day",
        )
    )
    numerator, denominator = min_similarity.as_integer_ratio()
    min_overlap_expr = f"int(greatest({min_shared}, ({numerator}L * size(codes) + {denominator - 1}) div {denominator}))"
    code_sets = materialize(
        _sort_codes_by_frequency(reports).selectExpr(
            "*", f"{min_overlap_expr} AS needed"
        )
    )

    def explode_prefix_codes(profiles: DataFrame) -> DataFrame:
        prefix_expr = "slice(codes, 1, size(codes) - needed + 1)"
        return lookup_join(profiles, code_sets, ["methods"]).selectExpr(
            "*", f"explode({prefix_expr}) AS code"
        )

    open_cases = reports.filter("NOT was_arrested")
    period_expr = f"{to_period_index('day', days)} AS period"
    open_profiles = aggregate(
        open_cases, [*_PROFILE_KEYS, period_expr], "collect_set(day) AS open_days"
    )
    # Among cleared crimes that differ only in report number, the lowest numbers always rank first.
    # This caps each period's list at `max_leads` entries per day in its time window.
    cleared_cases = _top_n_per_case(reports.filter("was_arrested"), "dr_no", max_leads)
    cleared_profiles = aggregate(
        explode_to_periods(cleared_cases, f"day - {days}", f"day + {days}", days),
        [*_PROFILE_KEYS, "period"],
        "collect_list(struct(day, dr_no)) AS offers",
    )
    similar_pairs = _compute_code_overlaps(
        explode_prefix_codes(open_profiles), explode_prefix_codes(cleared_profiles)
    ).filter(
        f"shared_codes >= {min_shared} AND {denominator}L * shared_codes >= {numerator}L * all_codes"
    )
    ranked = _top_n_per_case(
        _find_nearest_in_time(similar_pairs, max_leads, days),
        "similarity DESC, days_apart, lead_no",
        max_leads,
    )
    lead_expr = "struct(place, lead_no, shared_codes, similarity, days_apart)"
    top_leads = materialize(
        aggregate(ranked, _CASE_KEYS, f"collect_list({lead_expr}) AS leads")
    )
    return salted_lookup_join(
        open_cases, top_leads, _CASE_KEYS, how="inner"
    ).selectExpr("dr_no", "inline(leads)")


def _top_n_per_case(rows: DataFrame, order_by: str, count: int) -> DataFrame:
    """Return the top `count` rows per case, ranked by `place`.

    Spark discards most of the other rows before the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_CASE_KEYS)} ORDER BY {order_by}) AS place"
    return rows.selectExpr("*", rank_expr).filter(f"place <= {count}")


def _sort_codes_by_frequency(reports: DataFrame) -> DataFrame:
    """Return each distinct `methods` set with its `codes` sorted by how many sets contain them."""
    code_sets = reports.select("methods").distinct()
    postings = code_sets.selectExpr("methods", "explode(split(methods, ' ')) AS code")
    with_frequency = lookup_join(
        postings, aggregate(postings, ["code"], "count(*) AS uses"), ["code"]
    )
    sorted_codes_expr = "sort_array(collect_list(struct(uses, code))).code AS codes"
    return aggregate(with_frequency, ["methods"], sorted_codes_expr)


def _compute_code_overlaps(
    open_profiles: DataFrame, cleared_profiles: DataFrame
) -> DataFrame:
    """Compute intersection (`shared_codes`) and union (`all_codes`) sizes of open and cleared sets.

    Pairs are deduplicated by keeping only the match on their rarest shared code.
    """
    salt_counts = aggregate(
        open_profiles, _BLOCKING_KEYS, f"int(ceil(count(*) / {_LANE_SETS})) AS lanes"
    )
    left = lookup_join(open_profiles, salt_counts, _BLOCKING_KEYS).selectExpr(
        "*", "pmod(hash(methods), lanes) AS lane"
    )
    right = lookup_join(
        cleared_profiles, salt_counts, _BLOCKING_KEYS, how="inner"
    ).selectExpr(
        *(*_BLOCKING_KEYS, "offers", "codes AS lead_codes", "needed AS lead_needed"),
        "explode(sequence(0, lanes - 1)) AS lane",
    )
    return (
        left.join(right, [*_BLOCKING_KEYS, "lane"])
        .filter("size(codes) >= lead_needed AND size(lead_codes) >= needed")
        .selectExpr("*", "array_intersect(codes, lead_codes) AS shared")
        .filter("get(shared, 0) <=> code")
        .selectExpr(
            *(*_PROFILE_KEYS, "open_days", "offers", "size(shared) AS shared_codes"),
            "size(codes) + size(lead_codes) - size(shared) AS all_codes",
        )
    )


def _find_nearest_in_time(
    similar_pairs: DataFrame, max_leads: int, days: int
) -> DataFrame:
    """Return the `max_leads` candidates nearest in time for each set pair and open-case day."""
    gaps_expr = "transform(offers, o -> struct(abs(o.day - day) AS days_apart, o.dr_no AS lead_no))"
    return (
        similar_pairs.selectExpr("*", "explode(open_days) AS day")
        .selectExpr(
            *(*_CASE_KEYS, "shared_codes", "shared_codes / all_codes AS similarity"),
            f"inline(slice(sort_array({gaps_expr}), 1, {max_leads}))",
        )
        .filter(f"days_apart <= {days}")
    )


def similar_cleared_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crime without an arrest, find the three cleared crimes with the most similar MO."""
    crimes, _ = read_curated_feeds(spark, data_dir)
    return find_leads(crimes)
