"""String expressions: subject ids, test codes, lookups and value text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinspark.functions.numeric import nan_to_null


def subject_id(patient_id: Column, prefix: str) -> Column:
    """Unique subject id: ``prefix`` followed by the id exactly as stored.

    A missing id gives a missing subject id.
    """
    return F.concat(F.lit(prefix), patient_id)


def subject_id_joined(patient_id: Column, prefix: str) -> Column:
    """Subject id built the way a delimiter-join of trimmed parts builds it.

    The id loses its leading and trailing blanks; a blank or missing id adds
    nothing, so the result is the prefix alone (without its trailing ``-``).
    """
    part = F.nullif(F.trim(patient_id), F.lit(""))
    head = prefix[:-1] if prefix.endswith("-") else prefix
    return F.concat_ws("-", F.lit(head), part)


def test_code(test_name: Column, width: int = 8) -> Column:
    """Short test code: upper-cased name cut to ``width`` characters.

    ``Creatinine`` and ``Creatinine Clearance`` both give ``CREATINI``.
    """
    return F.substring(F.upper(test_name), 1, width)


# Vital-sign measure names and their VSTESTCD codes; other names map to NULL.
VITAL_CODES = {"Systolic BP": "SYSBP", "Diastolic BP": "DIABP", "BMI": "BMI"}


def code_lookup(value: Column, codes: Mapping[str, str]) -> Column:
    """Exact, case-sensitive lookup in a literal map; unknown values give NULL."""
    entries = []
    for key, code in codes.items():
        entries += [F.lit(key), F.lit(code)]
    return F.try_element_at(F.create_map(*entries), value)


def decimal_text(value: Column) -> Column:
    """A double as its shortest decimal text without exponent (``125.0``, ``0.87``,
    ``0.0001``); NaN and NULL give NULL."""
    text = nan_to_null(value).cast("string")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.regexp_replace(text, r"0*E.*|[-.]", "")
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    rest = F.substr(whole, power + 2)
    large = F.concat(F.left(whole, power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(text.isNull() | ~text.contains("E"), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def title_label(name: Column) -> Column:
    """A name as a label: ``_`` becomes a blank, and every run of letters starts
    with a capital and goes on in lower case (``free_T4`` gives ``Free T4``)."""
    runs = F.regexp_extract_all(F.translate(name, "_", " "), F.lit(r"(\p{L}+|\P{L}+)"), F.lit(0))
    return F.array_join(F.transform(runs, lambda r: F.concat(F.upper(F.left(r, F.lit(1))), F.lower(F.substr(r, F.lit(2))))), "")
