"""Code maps of the study exports and a pass-through recoder."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from curata.functions.ids import _col

# Sex codes of the record exports.
SEX_CODES = {"1": "M", "2": "F"}

# Race codes of the adult export (field `racial`).
RACE_CODES = {
    "1": "American Indian/Alaska Native",
    "2": "Asian",
    "3": "Black or African American",
    "4": "Hawaiian or Pacific Islander",
    "5": "White",
    "6": "More than one race",
    "99": "Unknown or not reported",
}

# Ethnicity codes of the adult export (field `ethnic`).
ETHNIC_CODES = {
    "1": "Hispanic or Latino",
    "2": "Not Hispanic or Latino",
    "3": "unknown or not reported",
}

# Raw event names to event codes, for every database.
EVENT_CODES = {
    "visit_1_arm_1": "V1",
    "follow_up_1_arm_1": "F1",
    "visit_2_arm_1": "V2",
    "visit_3_arm_1": "V3",
    "follow_up_2_arm_1": "F2",
    "follow_up_3_arm_1": "F3",
    "actigraphy_arm_1": "A",
    "covid_arm_1": "Covid",
    "covid_remote_arm_1": "CR",
}

# Events at which study visits (not surveys) happen.
ADULT_VISITS = ("V1", "V2", "CR")
DEV_VISITS = ("V1", "V2", "V3")


def map_literal(mapping: dict) -> Column:
    """A ``MapType`` literal of a small code map."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def recode(c: Column | str, mapping: dict, passthrough: bool = True) -> Column:
    """Recode exact values through ``mapping``; unmapped values (including
    ``''`` and null) pass through unchanged unless ``passthrough`` is false."""
    c = _col(c)
    mapped = F.try_element_at(map_literal(mapping), c)
    return F.coalesce(mapped, c) if passthrough else mapped


def event_code(c: Column | str) -> Column:
    """Raw event name to event code; unknown names give null."""
    return F.try_element_at(map_literal(EVENT_CODES), _col(c))
