"""Jobs against independent DuckDB statements of the same results, on the
regular tables and on the small copy with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from curata.plans import adult, family, inventories, people, scores
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    ("adult_spine", adult.adult_spine, adult.ADULT_SPINE_SQL),
    ("adult_toolbox_status", adult.adult_toolbox_status, adult.ADULT_TOOLBOX_STATUS_SQL),
    ("adult_penn_status", adult.adult_penn_status, adult.ADULT_PENN_STATUS_SQL),
    ("site_missingness_report", adult.site_missingness_frame, adult.SITE_MISSINGNESS_SQL),
    ("count_distinct_subjects", adult.count_distinct_subjects, adult.COUNT_DISTINCT_SUBJECTS_SQL),
    ("event_offsets_wide", adult.event_offsets_wide, adult.EVENT_OFFSETS_SQL),
    ("visit_timing_cohorts", adult.visit_timing_cohorts, adult.VISIT_TIMING_COHORTS_SQL),
    ("releasable_pins", adult.releasable_pins, adult.RELEASABLE_PINS_SQL),
    ("recode_demographics", adult.recode_demographics, adult.RECODE_DEMOGRAPHICS_SQL),
    ("days_from_baseline", adult.days_from_baseline, adult.DAYS_FROM_BASELINE_SQL),
    ("alias_crosswalk", adult.alias_crosswalk, adult.ALIAS_CROSSWALK_SQL),
    ("row_count_audit", adult.row_count_audit, adult.ROW_COUNT_AUDIT_SQL),
    ("teen_inventory", inventories.teen_inventory, inventories.TEEN_INVENTORY_SQL),
    ("person_registry", people.person_registry, people.PERSON_REGISTRY_SQL),
    ("score_changes", scores.score_changes, scores.SCORE_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck_for(base), sql)


FAMILY_CASES = [
    ("child_spine", family.child_spine, family.CHILD_SPINE_SQL),
    ("link_parent_child", family.link_parent_child, family.LINK_PARENT_CHILD_SQL),
    ("family_toolbox_status", family.family_toolbox_status, family.FAMILY_TOOLBOX_STATUS_SQL),
    ("family_releasable_pins", family.family_releasable_pins, family.FAMILY_RELEASABLE_PINS_SQL),
    ("child_penn_status", family.child_penn_status, family.CHILD_PENN_STATUS_SQL),
    ("child_missingness_report", family.child_missingness_report, family.CHILD_MISSINGNESS_SQL),
    ("collapse_race_checkboxes", family.collapse_race_checkboxes, family.COLLAPSE_RACE_SQL),
    ("normalize_height", family.normalize_heights, family.NORMALIZE_HEIGHT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", FAMILY_CASES, ids=[c[0] for c in FAMILY_CASES])
def test_family_job_matches_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck_for(base), sql)
