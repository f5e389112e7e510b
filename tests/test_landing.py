"""Landed CSV lines: parsing, quarantine, inventory and merging, against a plain Python reading.

The brute-force side uses the standard ``csv`` module on each file's lines.
"""

from __future__ import annotations

import csv
import math
from collections import defaultdict

import pytest

from panenlake.sources import landing
from panenlake.sources.tables import LANDING_SCHEMA, landing_lines

BOM = "\ufeff"


def _by_file(rows):
    files = defaultdict(list)
    for r in rows:
        files[r.file_path].append((r.line_number, r.line))
    for lines in files.values():
        lines.sort()
    return files


def _fields(line: str) -> list[str]:
    return next(csv.reader([line], quotechar='"', doublequote=True, skipinitialspace=False))


def _typed(value: str, kind: str):
    if value == "":
        return None
    if kind == "string":
        return value
    try:
        if kind == "int":
            return int(value.strip())
        return float(value.strip())
    except ValueError:
        return None


def brute_force_parse(rows, marker, columns, types):
    kept, bad = [], []
    for path, lines in _by_file(rows).items():
        if marker not in path or not lines or lines[0][0] != 1:
            continue
        header = _fields(lines[0][1].removeprefix(BOM))
        for number, line in lines[1:]:
            if line == "":
                continue
            fields = _fields(line)
            if len(fields) != len(header):
                bad.append((path, number, line, len(header), len(fields)))
                continue
            kept.append((path, number, *[_typed(v, k) for v, k in zip(fields, types)]))
    return kept, bad


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.fixture(scope="module")
def lines(spark, sf01):
    return landing_lines(spark, sf01)


@pytest.fixture(scope="module")
def local_lines(lines):
    return lines.collect()


def test_long_parse_matches_python_csv(lines, local_lines):
    expected, bad = brute_force_parse(local_lines, "/harvest_", landing.LONG_COLUMNS, landing.LONG_TYPES)
    got = sorted(tuple(r) for r in landing.land_long(lines).collect())
    expected.sort()
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)


def test_wide_parse_matches_python_csv(lines, local_lines):
    expected, _ = brute_force_parse(local_lines, "/luas_panen_", landing.WIDE_COLUMNS, landing.WIDE_TYPES)
    got = sorted(tuple(r) for r in landing.land_wide(lines).collect())
    expected.sort()
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)


def test_quarantine_matches_python_csv(lines, local_lines):
    _, bad_long = brute_force_parse(local_lines, "/harvest_", landing.LONG_COLUMNS, landing.LONG_TYPES)
    _, bad_wide = brute_force_parse(local_lines, "/luas_panen_", landing.WIDE_COLUMNS, landing.WIDE_TYPES)
    got = sorted(tuple(r) for r in landing.quarantine(lines).collect())
    assert got == sorted(bad_long + bad_wide)


def test_inventory_counts(lines, local_lines):
    inv = {r.file_path: r for r in landing.file_inventory(lines).collect()}
    files = _by_file(local_lines)
    assert set(inv) == set(files)
    for path, ls in files.items():
        row = inv[path]
        assert row.total_lines == len(ls)
        assert row.empty_lines == sum(1 for n, l in ls if n > 1 and l == "")
        assert row.data_lines == sum(1 for n, l in ls if n > 1 and l != "")
        assert row.has_bom == ls[0][1].startswith(BOM)


def test_merged_lines_are_gapless_and_headed_once(lines, local_lines):
    merged = defaultdict(list)
    for r in landing.merged_lines(lines, block=7).collect():
        merged[r.dataset].append((r.line_number, r.line))
    files = _by_file(local_lines)
    datasets = defaultdict(list)
    for path in sorted(files):
        datasets[path.rsplit("/", 1)[0]].append(path)
    assert set(merged) == set(datasets)
    for ds, parts in datasets.items():
        expected = [files[parts[0]][0][1].removeprefix(BOM)]
        for p in parts:
            expected += [l for n, l in files[p] if n > 1 and l != ""]
        got = sorted(merged[ds])
        assert [n for n, _ in got] == list(range(1, len(expected) + 1))
        assert [l for _, l in got] == expected


def test_awkward_made_up_lines(spark):
    # Made-up landed lines: a byte-order mark, quoted commas, doubled quotes,
    # a decimal comma, outer spaces, NaN, an empty field and a short record.
    header = BOM + ",".join(landing.LONG_COLUMNS)
    rows = [
        ("bronze/pertanian/harvest_x/part-00000.csv", 1, header),
        ("bronze/pertanian/harvest_x/part-00000.csv", 2, '"Bukit, Raya",2020,Padi,"4,64",1.5,2000,80,NaN'),
        ("bronze/pertanian/harvest_x/part-00000.csv", 3, '"Prov ""Biru""",2021, Jagung ,1.0,,2000,80,27'),
        ("bronze/pertanian/harvest_x/part-00000.csv", 4, ""),
        ("bronze/pertanian/harvest_x/part-00000.csv", 5, "Pendek,2020,Padi"),
        ("bronze/pertanian/harvest_x/part-00000.csv", 6, '"",2022,"Padi",1,2,3,4,5'),
    ]
    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    out = {r.line_number: r for r in landing.land_long(df).collect()}
    assert set(out) == {2, 3, 6}
    assert out[6].provinsi is None and out[6].komoditas == "Padi" and out[6].tahun == 2022
    assert out[2].provinsi == "Bukit, Raya" and out[2].luas_panen_ha is None and math.isnan(out[2].suhu_celsius)
    assert out[3].provinsi == 'Prov "Biru"' and out[3].komoditas == " Jagung " and out[3].produksi_ton is None
    bad = landing.quarantine(df).collect()
    assert [(r.line_number, r.expected_fields, r.found_fields) for r in bad] == [(5, 8, 3)]
    inv = landing.file_inventory(df).first()
    assert inv.has_bom and inv.header_ok and inv.empty_lines == 1 and inv.data_lines == 4 and inv.malformed_lines == 1
