"""One standard unit per laboratory test.

A result's name leads to its test, and its unit to the factor that converts the
value. Results with an unlisted test or unit stay, marked ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.functions import code_lookup, nan_to_null

STANDARD_UNITS = {
    "Glucose": "mg/dL",
    "Creatinine": "mg/dL",
    "Creatinine Clearance": "mL/min",
    "Sodium": "mEq/L",
    "Potassium": "mEq/L",
    "Hemoglobin": "g/dL",
    "White Blood Cell Count": "K/uL",
}

# Value in the standard unit per unit of the delivered one.
FACTORS = {
    ("Sodium", "mmol/L"): 1.0,
    ("Potassium", "mmol/L"): 1.0,
    ("Glucose", "mmol/L"): 18.016,
    ("Creatinine", "umol/L"): 0.011312,
}


def listed_test(name: Column) -> Column:
    """The listed test that a name stands for: case, blanks around it and
    anything from a ``(`` on don't matter; NULL if there is none."""
    bare = F.lower(F.trim(F.regexp_replace(name, r"(?s)\(.*", "")))
    return code_lookup(bare, {t.lower(): t for t in STANDARD_UNITS})


def harmonised(results: DataFrame, name: str, value: str, unit: str) -> DataFrame:
    """Add ``test, standard_unit, factor, standard_value, status`` to each result.

    ``status`` is ``as_delivered``, ``converted`` or ``unknown``. A NaN value
    becomes NULL.
    """
    test = listed_test(F.col(name))
    plain = F.concat_ws("|", test, F.lower(F.trim(F.col(unit))))
    factors = {f"{t}|{u.lower()}": 1.0 for t, u in STANDARD_UNITS.items()} | {f"{t}|{u.lower()}": f for (t, u), f in FACTORS.items()}
    factor = F.when(test.isNotNull() & F.col(unit).isNotNull(), code_lookup(plain, factors))
    standard = code_lookup(test, STANDARD_UNITS)
    return results.withColumns(
        {
            value: nan_to_null(F.col(value)),
            "test": test,
            "standard_unit": standard,
            "factor": factor,
            "standard_value": nan_to_null(F.col(value)) * factor,
            "status": F.when(factor.isNull(), "unknown").when(F.col(unit) == standard, "as_delivered").otherwise("converted"),
        }
    )
