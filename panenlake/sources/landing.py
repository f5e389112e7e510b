"""Landed CSV part files, held as one row per line, parsed into typed Bronze rows.

Each line is parsed on its own with JVM-side string functions, so parsing
is embarrassingly parallel: a large file is just many rows. CSV rules:

* line 1 of each file is its header; a leading byte-order mark is removed;
* empty lines are skipped;
* fields split on commas outside double quotes; a quoted field may hold
  commas, ``""`` inside it is one quote, and the enclosing quotes are
  removed; spaces are kept;
* a record whose field count differs from its file's header is set aside.

A line's file header comes from a join on ``file_path`` with one row per
file. Adaptive execution broadcasts that side when it is small and splits
a hot file's partitions when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panenlake.sources.tables import PANEL_SCHEMA

BOM = "\ufeff"
LONG_MARKER = "/harvest_"
WIDE_MARKER = "/luas_panen_"

# Header of the long harvest layout, in file order.
LONG_COLUMNS = (
    "provinsi", "tahun", "komoditas", "luas_panen_ha", "produksi_ton", "curah_hujan_mm", "kelembapan_pct", "suhu_celsius",
)
LONG_TYPES = ("string", "int", "string", "double", "double", "double", "double", "double")
LONG_HEADER = ",".join(LONG_COLUMNS)

# Header of the wide district layout: the district panel's 16 columns.
WIDE_COLUMNS = tuple(f.name for f in PANEL_SCHEMA.fields)
WIDE_TYPES = tuple(f.dataType.simpleString() for f in PANEL_SCHEMA.fields)
WIDE_HEADER = ",".join(WIDE_COLUMNS)

# With a comma put before the line, every field is a comma and what follows: quoted stretches, or
# anything but commas. A quote that is never closed holds the rest of the line. Nothing backtracks.
_FIELD = r',((?:"[^"]*+"?|[^,"]++)*+)'
# Spark reads ``1.5d`` and ``2f`` as numbers; in a CSV file they are text.
_SUFFIXED = r"[0-9.]\s*[dDfF]\s*$"


def strip_bom(col) -> Column:
    return F.regexp_replace(col, "^" + BOM, "")


def split_fields(line) -> Column:
    """The raw fields of a CSV line, quotes still on; commas inside quotes do not split."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def field_count(line) -> Column:
    return F.size(split_fields(line))


def unquote(field) -> Column:
    """Remove enclosing double quotes and turn ``""`` into ``"``; an empty field, quoted or not, is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), '"$', "")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def typed(text, kind: str) -> Column:
    """Text as a value of type ``kind``; null if it isn't one."""
    return text if kind == "string" else F.when(~text.rlike(_SUFFIXED), text.try_cast(kind))


def layout(path) -> Column:
    return F.when(path.contains(LONG_MARKER), "long").when(path.contains(WIDE_MARKER), "wide").otherwise("other")


def with_headers(lines: DataFrame) -> DataFrame:
    """Each line after line 1 with its file's header (mark removed) and the header's field count."""
    headers = lines.filter(F.col("line_number") == 1).select(
        "file_path", strip_bom(F.col("line")).alias("header")
    ).withColumn("expected_fields", field_count(F.col("header")))
    body = lines.filter(F.col("line_number") > 1)
    return body.join(headers, "file_path")


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with their field count and the header's."""
    rows = with_headers(lines).filter(F.col("line") != "")
    return rows.withColumn("_f", split_fields(F.col("line"))).withColumn("found_fields", F.size("_f"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    rows = data_lines(lines).filter(F.col("found_fields") != F.col("expected_fields"))
    return rows.select(
        "file_path", "line_number", "line", F.col("expected_fields").cast("int"), F.col("found_fields").cast("int")
    )


def parse_records(lines: DataFrame, columns: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Typed records of well-formed data lines; text that does not parse as its type becomes null."""
    rows = data_lines(lines).filter(F.col("found_fields") == F.col("expected_fields"))
    values = []
    for i, (name, kind) in enumerate(zip(columns, types)):
        # get() is null past the end, so the parse stays safe whatever order
        # the optimizer evaluates this and the field-count filter in.
        values.append(typed(unquote(F.get(F.col("_f"), i)), kind).alias(name))
    return rows.select("file_path", "line_number", *values)


def long_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_path").contains(LONG_MARKER))


def wide_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_path").contains(WIDE_MARKER))


def land_long(lines: DataFrame) -> DataFrame:
    """Typed long-layout Bronze rows from the ``harvest_*`` datasets."""
    return parse_records(long_lines(lines), LONG_COLUMNS, LONG_TYPES)


def land_wide(lines: DataFrame) -> DataFrame:
    """Typed district-panel Bronze rows from the ``luas_panen_*`` datasets."""
    return parse_records(wide_lines(lines), WIDE_COLUMNS, WIDE_TYPES)


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file: layout, line counts, byte-order mark, header check, malformed lines."""
    first = lines.filter(F.col("line_number") == 1).select(
        "file_path",
        F.col("line").startswith(BOM).alias("has_bom"),
        strip_bom(F.col("line")).alias("_header"),
    )
    kind = layout(F.col("file_path"))
    expected = F.when(kind == "long", F.lit(LONG_HEADER)).when(kind == "wide", F.lit(WIDE_HEADER))
    first = first.select(
        "file_path", "has_bom", F.coalesce(F.col("_header") == expected, F.lit(False)).alias("header_ok"),
    )
    counts = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if((F.col("line_number") > 1) & (F.col("line") == "")).alias("empty_lines"),
        F.count_if((F.col("line_number") > 1) & (F.col("line") != "")).alias("data_lines"),
    )
    malformed = quarantine(lines).groupBy("file_path").agg(F.count(F.lit(1)).alias("malformed_lines"))
    out = counts.join(first, "file_path", "left").join(malformed, "file_path", "left")
    return out.select(
        "file_path", layout(F.col("file_path")).alias("layout"), "total_lines",
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"), F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        "empty_lines", "data_lines", F.coalesce("malformed_lines", F.lit(0).cast("bigint")).alias("malformed_lines"),
    )


# Lines per block when numbering merged files. Each block is ranked on its own,
# so no task ever sorts more than this many lines of one dataset.
SEQUENCE_BLOCK = 1 << 20


def merged_lines(lines: DataFrame, block: int = SEQUENCE_BLOCK) -> DataFrame:
    """The lines of one merged CSV file per dataset: the first part's header, then every part's data lines.

    Parts are ordered by file name and lines by line number. Line numbers of
    the merged file are gapless: per-block counts give each block's offset
    (a window over the small table of blocks), and ranks within a block add to it.
    """
    with_ds = lines.withColumn("dataset", F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1))
    firsts = with_ds.filter(F.col("line_number") == 1).groupBy("dataset").agg(F.min("file_path").alias("file_path"))
    header = with_ds.filter(F.col("line_number") == 1).join(firsts, ["dataset", "file_path"], "left_semi").select(
        "dataset", F.lit(1).cast("bigint").alias("line_number"), strip_bom(F.col("line")).alias("line")
    )
    body = with_ds.filter((F.col("line_number") > 1) & (F.col("line") != "")).withColumn(
        "_block", F.floor(F.col("line_number") / block)
    )
    blocks = body.groupBy("dataset", "file_path", "_block").agg(F.count(F.lit(1)).alias("_cnt"))
    order = Window.partitionBy("dataset").orderBy("file_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_cnt").over(order), F.lit(0)))
    numbered = body.join(blocks.select("dataset", "file_path", "_block", "_off"), ["dataset", "file_path", "_block"])
    local = F.row_number().over(Window.partitionBy("dataset", "file_path", "_block").orderBy("line_number"))
    data = numbered.select("dataset", (F.col("_off") + local + F.lit(1)).cast("bigint").alias("line_number"), "line")
    return header.unionByName(data)
