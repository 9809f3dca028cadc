"""Schemas and column roles for the two feeds: crime reports and arrests.

Feed-agnostic code takes a `Feed` and looks up column names on it, so each rule is defined only
once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Each feed has two parts: historical years, downloaded once, and recent years, refreshed monthly.
ERAS = ("archive", "current")

# A row is valid only if the person has an age within these bounds and one of these sex codes.
AGE_BOUNDS = (0, 120)
SEX_CODES = ("M", "F")

# Metadata columns that update streams prepend to a feed's schema.
UPDATE_COLUMNS = {"update_id": "bigint", "received_at": "timestamp_ntz"}

# Sort keys for a report's updates. The last update is the current version.
UPDATE_ORDER = ("received_at", "update_id")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema and column roles of one record type.

    `raw` lists the source columns in file order. `converted` maps the columns validated during
    curation to their target types. `moments` maps each derived timestamp to its source date and
    time columns; its first entry is the event time.
    """

    name: str
    key: str
    age: str
    sex: str
    descent: str
    area_code: str
    district: str
    offence_code: str
    offence_label: str
    raw: Mapping[str, str]
    converted: Mapping[str, str]
    moments: Mapping[str, tuple[str, str]]

    @property
    def event_time(self) -> str:
        """The name of the curated timestamp column for the crime or arrest."""
        return next(iter(self.moments))

    @property
    def dates(self) -> list[str]:
        """The raw columns that contain date strings."""
        date_only_cols = [
            name for name, data_type in self.converted.items() if data_type == "date"
        ]
        return date_only_cols + [date_col for date_col, _ in self.moments.values()]

    @property
    def carried(self) -> list[str]:
        """The raw columns, excluding the date and time columns combined into timestamps."""
        timestamp_source_cols = {
            column for pair in self.moments.values() for column in pair
        }
        return [name for name in self.raw if name not in timestamp_source_cols]

    @property
    def update_columns(self) -> dict[str, str]:
        """The schema of this feed's update stream."""
        return {**UPDATE_COLUMNS, **self.raw}

    @property
    def valid_age(self) -> str:
        """A SQL predicate, never null, that checks the age is within `AGE_BOUNDS`."""
        min_age, max_age = AGE_BOUNDS
        return f"({self.age} IS NOT NULL AND {self.age} >= {min_age} AND {self.age} <= {max_age})"

    @property
    def valid_sex(self) -> str:
        """A SQL predicate, never null, that checks for an exact match in `SEX_CODES`."""
        return f"({self.sex} IS NOT NULL AND {self.sex} IN {SEX_CODES})"

    @property
    def valid(self) -> str:
        """The SQL row filter used for every published total. Age 0 (unknown) is valid."""
        return f"({self.valid_age} AND {self.valid_sex})"


CRIME = Feed(
    name="crime",
    key="dr_no",
    age="vict_age",
    sex="vict_sex",
    descent="vict_descent",
    area_code="area",
    district="rpt_dist_no",
    offence_code="crm_cd",
    offence_label="crm_cd_desc",
    raw={
        "dr_no": "bigint",
        "date_rptd": "string",
        "date_occ": "string",
        "time_occ": "string",
        "area": "string",
        "area_name": "string",
        "rpt_dist_no": "int",
        "part_1_2": "int",
        "crm_cd": "int",
        "crm_cd_desc": "string",
        "mocodes": "string",
        "vict_age": "int",
        "vict_sex": "string",
        "vict_descent": "string",
        "premis_cd": "int",
        "premis_desc": "string",
        "weapon_used_cd": "int",
        "weapon_desc": "string",
        "status": "string",
        "status_desc": "string",
        "crm_cd_1": "int",
        "crm_cd_2": "int",
        "crm_cd_3": "int",
        "crm_cd_4": "int",
        "address": "string",
        "cross_street": "string",
        "lat": "double",
        "lon": "double",
    },
    converted={
        "date_rptd": "date",
        "area": "smallint",
        "rpt_dist_no": "smallint",
        "part_1_2": "smallint",
        "crm_cd": "smallint",
        "vict_age": "smallint",
        "premis_cd": "smallint",
        "crm_cd_1": "smallint",
        "crm_cd_2": "smallint",
        "crm_cd_3": "smallint",
        "crm_cd_4": "smallint",
        "lat": "float",
        "lon": "float",
    },
    moments={"datetime_occ": ("date_occ", "time_occ")},
)

ARREST = Feed(
    name="arrest",
    key="report_id",
    age="age",
    sex="sex_code",
    descent="descent_code",
    area_code="area_id",
    district="reporting_district",
    offence_code="charge_group_code",
    offence_label="charge_group_description",
    raw={
        "report_id": "bigint",
        "report_type": "string",
        "arrest_date": "string",
        "arrest_time": "string",
        "area_id": "string",
        "area_name": "string",
        "reporting_district": "int",
        "age": "int",
        "sex_code": "string",
        "descent_code": "string",
        "charge_group_code": "int",
        "charge_group_description": "string",
        "arrest_type_code": "string",
        "charge": "string",
        "charge_description": "string",
        "disposition_description": "string",
        "address": "string",
        "cross_street": "string",
        "lat": "double",
        "lon": "double",
        "location_point": "string",
        "booking_date": "string",
        "booking_time": "string",
        "booking_location": "string",
        "booking_location_code": "int",
    },
    converted={
        "area_id": "smallint",
        "reporting_district": "smallint",
        "age": "bigint",
        "charge_group_code": "smallint",
        "lat": "double",
        "lon": "double",
        "booking_location_code": "bigint",
    },
    moments={
        "arrest_datetime": ("arrest_date", "arrest_time"),
        "booking_datetime": ("booking_date", "booking_time"),
    },
)

FEEDS = (CRIME, ARREST)
