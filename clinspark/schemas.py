"""Declared schemas of the raw inputs and of every produced dataset.

Raw tables are always read with these schemas, never inferred: ids such as
``05378334`` or ``4869E625`` must stay text. Output schemas fix column order
and types so that a domain always has the same shape, whatever the data.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """``"name type, name type"`` to a StructType of nullable fields."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW = {
    "patients": _schema("patient_id string, gender string, dob date, race string"),
    "encounters": _schema(
        "patient_id string, encounter_id string, admission_date date, discharge_date date, "
        "outcome string, diagnosis_code string, src_ord bigint"
    ),
    "labs": _schema(
        "patient_id string, encounter_id string, date date, test_name string, "
        "result_value double, unit string, src_ord bigint"
    ),
    "vitals": _schema(
        "patient_id string, encounter_id string, date date, measure string, value double, "
        "unit string, src_ord bigint"
    ),
    "registrations": _schema(
        "reg_id bigint, patient_id string, registered_on date, given_name string, family_name string, "
        "dob date, gender string, postcode string, phone string"
    ),
    "adm_patients": _schema(
        "patient_id string, gender string, dob date, ethnicity string, marital_status string"
    ),
    "admissions": _schema(
        "patient_id string, admission_id string, admittime timestamp_ntz, dischtime timestamp_ntz, "
        "admission_type string, admission_location string, discharge_location string, "
        "insurance string, hospital_expire_flag bigint, src_ord bigint"
    ),
    "diagnoses": _schema("admission_id string, diagnosis_code string, src_ord bigint"),
    "lab_results": _schema(
        "admission_id string, itemid string, item_name string, value double, value_unit string, "
        "charttime timestamp_ntz, src_ord bigint"
    ),
}

STUDY_TABLES = ("patients", "encounters", "labs", "vitals")
ADMISSION_TABLES = ("adm_patients", "admissions", "diagnoses", "lab_results")

DM = _schema(
    "STUDYID string, DOMAIN string, USUBJID string, SUBJID string, RFSTDTC string, "
    "RFENDTC string, SITEID string, AGE bigint, AGEU string, SEX string, RACE string, "
    "ETHNIC string, ARMCD string, ARM string, ACTARMCD string, ACTARM string, COUNTRY string, "
    "BRTHDTC string"
)
DM_AGED = _schema(
    "STUDYID string, DOMAIN string, USUBJID string, SUBJID string, SITEID string, AGE bigint, "
    "AGEU string, SEX string, RACE string, ARMCD string, ARM string, ACTARMCD string, "
    "ACTARM string, COUNTRY string, BRTHDTC string"
)
LB = _schema(
    "STUDYID string, DOMAIN string, USUBJID string, LBSEQ bigint, LBTESTCD string, "
    "LBTEST string, LBCAT string, LBORRES string, LBORRESU string, LBORNRLO string, "
    "LBORNRHI string, LBSTRESC string, LBSTRESN double, LBSTRESU string, LBDTC string, "
    "VISITNUM bigint, VISIT string"
)
VS = _schema(
    "STUDYID string, DOMAIN string, USUBJID string, VSSEQ bigint, VSTESTCD string, "
    "VSTEST string, VSORRES string, VSORRESU string, VSSTRESC string, VSSTRESN double, "
    "VSSTRESU string, VSDTC string"
)
HO = _schema(
    "STUDYID string, DOMAIN string, USUBJID string, HOSEQ bigint, HODECOD string, "
    "HOTERM string, HOSTDTC string, HOENDTC string, HOSTDY bigint, HOCAT string"
)
ADSL = _schema(
    "STUDYID string, USUBJID string, SUBJID string, SITEID string, AGE bigint, SEX string, "
    "RACE string, ARM string, SAFFL string, ITTFL string, TRT01P string, NHOSP bigint, "
    "READM_FL string, BMIBL double, BRTHDTC string"
)
ADSL_FULL = _schema(
    "STUDYID string, DOMAIN string, USUBJID string, SUBJID string, SITEID string, AGE bigint, "
    "AGEU string, SEX string, RACE string, ARMCD string, ARM string, ACTARMCD string, "
    "ACTARM string, COUNTRY string, BRTHDTC string, NHOSP bigint, READM_FL string, "
    "BMIBL double, SAFFL string, ITTFL string, TRT01P string, TRT01A string"
)
ADLB = _schema(
    "STUDYID string, DOMAIN string, USUBJID string, LBSEQ bigint, LBTESTCD string, "
    "LBTEST string, LBCAT string, LBORRES string, LBORRESU string, LBORNRLO string, "
    "LBORNRHI string, LBSTRESC string, LBSTRESN double, LBSTRESU string, LBDTC string, "
    "VISITNUM bigint, VISIT string, TRT01P string, SAFFL string, AVAL double, PARAM string, "
    "PARAMCD string, AVALU string, BASE double, CHG double, PCHG double, ANL01FL string"
)

DOMAINS = {"DM": DM, "LB": LB, "VS": VS, "HO": HO}
