"""The export-text parser against Python's csv module on made-up files with every kind of dirt."""

import csv
import decimal
import io
import re

from trackstats.schemas import RAW_TRACK_COLUMNS, RAW_TRACKS_SCHEMA
from trackstats.sources import export_text

HEADER = ",".join(RAW_TRACK_COLUMNS)
NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
LIMITS = {"int": 2**31, "bigint": 2**63}


def _record(track, title, duration="215000", popularity="40", extra=None):
    fields = [track, title, "1", duration, "0", track, "", "3", popularity, "", "0.5", "0.5", "0.5", "0.5",
              "5", "0.5", "-6.5", "1", "0.05", "120.0", "4", "0.7", "Album", "album", "album", "946684800000",
              "50", "Artist", "60", "1000", "rock"]
    if extra is not None:
        fields.append(extra)
    return ",".join(fields)


def _quoted(value):
    return '"' + value.replace('"', '""') + '"'


# Made-up export files for the test; the second uses CRLF endings and ends inside a quote.
FILE_ONE = [
    HEADER,
    _record("t1", "Plain"),
    _record("t2", _quoted('Line\nbreak, "quoted"')),
    "",
    HEADER,
    _record("t3", _quoted("")),
    _record("t4", "Bad", duration="3:41"),
    _record("t5", "Short")[:40],
    _record("t6", "Extra", extra="x"),
    _record("t7", _quoted("L" * 20_000)),
    _record("t8", "Wide", popularity="99999999999"),
    _record("t9", "Exp", duration="2.15e5"),
    *(
        _record(f"n{i}", "Number", duration=number)
        for i, number in enumerate(
            ["1.0000000000000001", "7.000000000000000000000", "120e-1", "12e-1", "0.0e-3", "1.25e1", ".5e1", "1e-30"]
        )
    ),
]
FILE_TWO = [HEADER + "\r", _record("u1", "Crlf") + "\r", _record("u2", '"never closed') + "\r", "tail,of,file\r"]


def _lines(file_id, physical):
    text = "\n".join(physical)
    return [(file_id, n, line) for n, line in enumerate(text.split("\n"), 1)]


def _valid(value, type_name):
    if type_name == "double":
        return NUMBER.fullmatch(value) is not None
    if INTEGER.fullmatch(value):
        return -LIMITS[type_name] <= int(value) < LIMITS[type_name]
    if NUMBER.fullmatch(value):
        number = decimal.Decimal(value)
        return number == int(number) and -LIMITS[type_name] <= number < LIMITS[type_name]
    return False


def _expected(files):
    good, bad = {}, {}
    types = {f.name: f.dataType.simpleString() for f in RAW_TRACKS_SCHEMA.fields}
    for file_id, physical in files.items():
        text = "\n".join(line[:-1] if line.endswith("\r") else line for line in physical)
        reader = csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL, strict=False)
        last = 0
        for fields in reader:
            first, last = last + 1, reader.line_num
            if not fields or fields == RAW_TRACK_COLUMNS:
                continue
            key = (file_id, first)
            if len(fields) != len(RAW_TRACK_COLUMNS):
                bad[key] = ("field_count", None)
                continue
            wrong = [n for n, v in zip(RAW_TRACK_COLUMNS, fields)
                     if v is not None and types[n] in ("int", "bigint", "double") and not _valid(v, types[n])]
            if wrong:
                bad[key] = ("bad_number", wrong[0])
            else:
                good[key] = fields
    return good, bad


def test_parser_matches_csv_module(spark):
    files = {1: FILE_ONE, 2: FILE_TWO}
    rows = _lines(1, FILE_ONE) + _lines(2, FILE_TWO)
    lines = spark.createDataFrame(rows, "file_id bigint, line_no int, text string").repartition(3)
    records = export_text.parse_records(lines)
    good, bad = _expected(files)
    got_bad = {(r.file_id, r.line_no): (r.reason, r.bad_column) for r in export_text.record_errors(records).collect()}
    assert got_bad == bad
    typed = export_text.typed_rows(records).collect()
    assert {(r.file_id, r.line_no) for r in typed} == set(good)
    for r in typed:
        fields = good[(r.file_id, r.line_no)]
        assert r.id == fields[0] and r.track_name == fields[1]
        assert r.duration == int(float(fields[3]))


def test_small_chunks_give_the_same_records(spark):
    rows = _lines(1, FILE_ONE) + _lines(2, FILE_TWO)
    lines = spark.createDataFrame(rows, "file_id bigint, line_no int, text string")
    wide = export_text.record_lines(lines).collect()
    narrow = export_text.record_lines(lines, chunk_lines=2).collect()
    assert sorted(map(tuple, wide)) == sorted(map(tuple, narrow))


def test_inferred_export_schema(spark, data_root):
    import os

    from trackstats import jobs

    df = jobs.infer_export_schema(spark, os.path.join(data_root, "sf0.01"))
    types = dict(df.dtypes)
    assert df.columns == RAW_TRACK_COLUMNS
    assert types["id"] == "string" and types["track_name"] == "string"
    assert types["release_date"] == "bigint" and types["acousticness"] == "double"
    assert types["disc_number"] == "int"
    # a column holding 'n/a' somewhere cannot be numeric
    assert types["popularity"] == "string"
    assert df.count() > 0
