"""Canonical forms of free-text names.

Province, commodity and district names arrive in many spellings: mixed case,
outer spaces, doubled inner spaces, and district prefixes such as ``Kota``
or ``Kab.``. These helpers turn them into one canonical spelling with
JVM-side string functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panenlake.functions.expressions import as_column


def squeeze_spaces(col) -> Column:
    """Trim outer white space and make every inner white-space run one space."""
    c = as_column(col)
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def canonical_text(col) -> Column:
    """Trimmed, single-spaced, each word capitalised; null stays null.

    Applying it twice gives the same value as applying it once.
    """
    return F.initcap(squeeze_spaces(col))


# District spellings that mark a city: a leading "Kota " or a trailing " (Kota)".
# A leading "Kab. " marks a regency and is dropped like the city markers.
CITY_PREFIX = r"(?i)^kota\s"
CITY_SUFFIX = r"(?i)\s\(kota\)$"
REGENCY_PREFIX = r"(?i)^kab\.\s"


def district_type(col) -> Column:
    """'kota' when the name starts with 'Kota ' or ends with ' (Kota)', else 'kabupaten'."""
    c = as_column(col)
    is_city = c.rlike(CITY_PREFIX) | c.rlike(CITY_SUFFIX)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(is_city, F.lit("kota")).otherwise(F.lit("kabupaten"))


def district_name(col) -> Column:
    """The district name without its 'Kota ', 'Kab. ' or ' (Kota)' marker, in canonical form."""
    c = as_column(col)
    stripped = F.regexp_replace(c, CITY_PREFIX, "")
    stripped = F.regexp_replace(stripped, REGENCY_PREFIX, "")
    stripped = F.regexp_replace(stripped, CITY_SUFFIX, "")
    return canonical_text(stripped)


def canonical_sql(expr: str) -> str:
    """The canonical form of a text expression written as DuckDB SQL, for reference queries."""
    squeezed = f"regexp_replace(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"
    return f"array_to_string(list_transform(string_split({squeezed}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def district_name_sql(expr: str) -> str:
    """:func:`district_name` written as DuckDB SQL, for reference queries."""
    stripped = (
        f"regexp_replace(regexp_replace(regexp_replace({expr}, '(?i)^kota\\s', ''), '(?i)^kab\\.\\s', ''), "
        "'(?i)\\s\\(kota\\)$', '')"
    )
    return canonical_sql(stripped)


def district_type_sql(expr: str) -> str:
    """:func:`district_type` written as DuckDB SQL, for reference queries."""
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL WHEN regexp_matches({expr}, '(?i)^kota\\s') "
        f"OR regexp_matches({expr}, '(?i)\\s\\(kota\\)$') THEN 'kota' ELSE 'kabupaten' END"
    )
