"""Property tests: canonical text and the landed-CSV parser against plain-Python references.

Inputs are random strings generated by Hypothesis; each example is checked
in one Spark job over a batch of generated values.
"""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panenlake.functions.text import canonical_text
from panenlake.sources import landing
from panenlake.sources.tables import LANDING_SCHEMA

WORDY = st.text(alphabet="abcXYZ \t\"'.-,ñ", max_size=30)


def canonical_reference(value: str) -> str:
    words = value.replace("\t", " ").split(" ")
    words = [w for w in words if w]
    return " ".join(w[:1].upper() + w[1:].lower() for w in words)


@settings(max_examples=20, deadline=None)
@given(st.lists(WORDY, min_size=1, max_size=40))
def test_canonical_text_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(canonical_text("v").alias("c")).collect()]
    assert got == [canonical_reference(v) for v in values]


FIELD = st.text(alphabet='ab ,"x1.', max_size=12)


def _line(fields) -> str:
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=8, max_size=8), min_size=1, max_size=30))
def test_landed_fields_round_trip_through_csv_quoting(spark, records):
    header = ",".join(landing.LONG_COLUMNS)
    path = "bronze/pertanian/harvest_prop/part-00000.csv"
    rows = [(path, 1, header)] + [(path, i + 2, _line(r)) for i, r in enumerate(records)]
    # A line of only empty fields has no text in it and is skipped as an empty line.
    kept = [(i + 2, r) for i, r in enumerate(records) if _line(r) != ""]
    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    parsed = df.filter(F.col("line_number") > 1).withColumn("_f", landing.split_fields(F.col("line")))
    got = {r.line_number: [None if v is None else v for v in r.fields] for r in parsed.select(
        "line_number", F.transform("_f", landing.unquote).alias("fields")).collect()}
    for number, fields in kept:
        assert got[number] == [f if f != "" else None for f in fields]
    assert landing.quarantine(df).count() == 0
