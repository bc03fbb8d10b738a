"""People filed under several ids, found by weighted agreement of their forms.

Only forms that can reach the least total are compared. A different given name
costs so much that the other four fields must then fall short; without one, two of
them have to agree, and unless a birth date is missing, one of the two is the birth
date or both are postcode and phone. Pairs meet on those combinations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.operators.components import connected_components

# Weight of a field that agrees, and of one that differs. The combinations in
# :func:`_meeting_places` follow from these numbers.
WEIGHTS = {"given_name": (4, -10), "family_name": (5, -3), "dob": (6, -5), "postcode": (3, -1), "phone": (6, -1)}
LEAST = 11
NAMES = ("given_name", "family_name")


def plain_fields(forms: DataFrame) -> DataFrame:
    """The compared fields without case and blanks, of a phone only the digits;
    what is left empty is null. Equal forms of one patient become one."""
    text = {n: F.lower(F.trim(n)) for n in ("given_name", "family_name", "postcode")} | {"phone": F.regexp_replace("phone", "[^0-9]", "")}
    return forms.select("patient_id", "dob", *(F.when(c != "", c).alias(n) for n, c in text.items())).distinct()


def _total() -> Column:
    def weight(field: str) -> Column:
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        # One letter more, less or other makes no difference to a name.
        same = F.levenshtein(a, b, 1) >= 0 if field in NAMES else a == b
        agrees, differs = WEIGHTS[field]
        return F.when(same, agrees).when(~same, differs).otherwise(0)

    return reduce(Column.__add__, map(weight, WEIGHTS))


def _meeting_places(forms: DataFrame) -> DataFrame:
    """Each form once per place where it meets others: ``place``, and ``needs_gap``
    if only pairs with a missing birth date need it."""
    # Names one edit apart share the name itself or what is left without one letter.
    family = "array_distinct(array_append(transform(sequence(1, char_length(family_name)), i -> concat(left(family_name, i - 1), substring(family_name, i + 1))), family_name))"
    places = [
        "array(if(dob IS NULL OR phone IS NULL, NULL, struct(false AS needs_gap, xxhash64(1, dob, phone) AS place)))",
        "array(if(dob IS NULL OR postcode IS NULL, NULL, struct(false AS needs_gap, xxhash64(2, dob, postcode) AS place)))",
        "array(if(postcode IS NULL OR phone IS NULL, NULL, struct(false AS needs_gap, xxhash64(3, postcode, phone) AS place)))",
        f"if(dob IS NULL, NULL, transform({family}, f -> struct(false AS needs_gap, xxhash64(4, dob, f) AS place)))",
        f"if(phone IS NULL, NULL, transform({family}, f -> struct(true AS needs_gap, xxhash64(5, phone, f) AS place)))",
        f"if(postcode IS NULL, NULL, transform({family}, f -> struct(true AS needs_gap, xxhash64(6, postcode, f) AS place)))",
    ]
    none = "cast(array() AS array<struct<needs_gap: boolean, place: bigint>>)"
    all_ = F.expr(f"array_compact(concat({', '.join(f'coalesce({p}, {none})' for p in places)}))")
    return forms.select("*", F.inline(all_))


def linked_ids(forms: DataFrame) -> DataFrame:
    """Pairs of different ``patient_id`` with a pair of forms that totals ``LEAST``
    or more: ``a, b`` (``a`` the smaller) and ``total``, the highest one."""
    placed = _meeting_places(plain_fields(forms))
    gaps = placed.where("needs_gap AND dob IS NULL")
    usual = placed.where("NOT needs_gap")
    different = F.expr("a.place = b.place AND a.patient_id != b.patient_id")
    met = [
        usual.alias("a").join(usual.alias("b"), different & F.expr("a.patient_id < b.patient_id")),
        gaps.alias("a").join(placed.where("needs_gap").alias("b"), different),
    ]
    ends = F.least("a.patient_id", "b.patient_id").alias("a"), F.greatest("a.patient_id", "b.patient_id").alias("b")
    scored = [pairs.select(*ends, _total().alias("total")).where(F.col("total") >= LEAST) for pairs in met]
    return scored[0].unionByName(scored[1]).groupBy("a", "b").agg(F.max("total").cast("long").alias("total"))


def persons(forms: DataFrame, links: DataFrame) -> DataFrame:
    """One row per ``patient_id``: the smallest id of the same person, and the
    number of that person's ids and forms. Links chain."""
    counts = forms.groupBy("patient_id").agg(F.count("*").alias("own"))
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "patient_id")
    rooted = counts.join(roots, "patient_id", "left").withColumn("root", F.coalesce("root", "patient_id"))
    whole = rooted.groupBy("root").agg(F.min("patient_id").alias("person_id"), F.count("*").alias("ids"), F.sum("own").alias("forms"))
    return rooted.join(whole, "root").select("patient_id", "person_id", "ids", "forms")
