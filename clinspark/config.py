"""Study constants and run parameters.

The study identifiers, arm and treatment labels are fields of a frozen
dataclass so that a second study can reuse every operator with its own values.
Nothing in the package reads the clock: dates that the mappings depend on
(``as_of``) are passed in explicitly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class StudyConfig:
    """Constants written into the tabulation and analysis datasets."""

    # Study-level identifiers and the fixed values of the DM domain.
    study_id: str = "EHR_PROJECT_001"
    subject_prefix: str = "EHR-001-"
    site_id: str = "001"
    age_unit: str = "YEARS"
    arm_code: str = "SCRN"
    arm: str = "Screening"
    country: str = "USA"
    # LB and HO constants.
    lab_category: str = "CHEMISTRY"
    visit_number: int = 1
    visit: str = "UNSCHEDULED"
    stay_decode: str = "INPATIENT STAY"
    # ADaM population flags and treatment.
    safety_flag: str = "Y"
    itt_flag: str = "Y"
    treatment: str = "Standard of Care"
    analysis_flag: str = "Y"
    # The outcome text that marks a readmission (compared exactly).
    readmitted_term: str = "READMITTED"


DEFAULT_STUDY = StudyConfig()

# The date ages are computed at in the restated DM and the subject features.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
