"""Parsing export files held as text lines: (file_id, line_no, text), one row per physical line.

A record may span lines when a quoted field holds a line break, so whether a line starts a record
depends on the quotes of every earlier line of its file. That is a prefix scan over the file, done
in two levels so no task ever holds a whole file: each chunk of lines is scanned on its own for
both ways it can be entered (outside or inside quotes), and a scan over the per-chunk summaries
(a table a chunk-length smaller than the lines) decides how each chunk is entered.

A line inside quotes continues the record above it. Outside quotes, a blank line or a repeat of the
header is skipped and any other line starts a record. Fields split at commas outside quotes; in a
quoted field a doubled quote is one quote; a quoted empty field is the empty string and an unquoted
empty field is NULL; nothing is trimmed. A good record has exactly the header's number of fields
and a valid number in every non-NULL numeric field. Field counts come from a sum over the record's
lines, so only records with the right count are ever assembled into one value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from trackstats.schemas import RAW_TRACKS_SCHEMA

CHUNK_LINES = 1 << 16

# One field of a record, matched after a comma put in front of the record so that no match is
# empty: unquoted characters and quoted sections (a doubled quote is two adjacent sections); an
# unterminated quoted section runs to the end of the record.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
# The same field rule without possessive quantifiers, for engines that lack them.
PLAIN_FIELD_PATTERN = r',((?:[^,"]|"[^"]*(?:"|\z))*)'

NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
MANTISSA_PATTERN = r"^[+-]?([0-9]*)\.?([0-9]*)"
EXPONENT_PATTERN = r"[eE](.*)$"

_INT_RANGES = {IntegerType(): (-(2**31), 2**31 - 1), LongType(): (-(2**63), 2**63 - 1)}


def header_line(schema: StructType = RAW_TRACKS_SCHEMA) -> str:
    return ",".join(f.name for f in schema.fields)


def _strip_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def _count_of(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def record_lines(lines: DataFrame, schema: StructType = RAW_TRACKS_SCHEMA, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Lines that belong to records: file_id, record_line (first line of the record), line_no,
    text (carriage return dropped) and commas, the commas of the line outside quotes.

    One window over each chunk's own lines finds, for both ways the chunk can be entered (outside
    or inside quotes), where its records start. A scan over the small chunk table then fixes how
    each chunk is entered and the last record start before it, so the lines shuffle only once.
    """
    header = header_line(schema)
    prepared = lines.select(
        "file_id",
        "line_no",
        _strip_cr(F.col("text")).alias("text"),
        F.floor(F.col("line_no") / chunk_lines).alias("chunk"),
    ).withColumn("quotes", _count_of(F.col("text"), '"'))

    in_chunk = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    odd_before = F.coalesce(F.sum("quotes").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 1
    filler = (F.col("text") == "") | (F.col("text") == header)
    # A line starts a record when it is outside quotes and not filler. Entered outside quotes, a
    # line is outside when an even number of quotes precede it in the chunk; entered inside, odd.
    local = prepared.select(
        "*",
        odd_before.alias("odd_before"),
        filler.alias("filler"),
    ).select(
        "*",
        F.when(~F.col("odd_before") & ~F.col("filler"), F.col("line_no")).alias("start_if_outside"),
        F.when(F.col("odd_before") & ~F.col("filler"), F.col("line_no")).alias("start_if_inside"),
    ).select(
        "*",
        F.max("start_if_outside").over(so_far).alias("last_if_outside"),
        F.max("start_if_inside").over(so_far).alias("last_if_inside"),
    )

    chunks = local.groupBy("file_id", "chunk").agg(
        F.sum("quotes").alias("chunk_quotes"),
        F.max("start_if_outside").alias("chunk_last_outside"),
        F.max("start_if_inside").alias("chunk_last_inside"),
    )
    over_chunks = Window.partitionBy("file_id").orderBy("chunk")
    before = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    entered_inside = F.coalesce(F.sum("chunk_quotes").over(before), F.lit(0)) % 2 == 1
    entries = chunks.withColumn("entered_inside", entered_inside).withColumn(
        "chunk_last",
        F.when(F.col("entered_inside"), F.col("chunk_last_inside")).otherwise(F.col("chunk_last_outside")),
    )
    entries = entries.select(
        "file_id", "chunk", "entered_inside", F.max("chunk_last").over(before).alias("start_before_chunk")
    )

    located = local.join(entries, ["file_id", "chunk"]).withColumn(
        "inside", F.col("entered_inside") != F.col("odd_before")
    )
    located = located.where(F.col("inside") | ~F.col("filler"))
    record_line = F.coalesce(
        F.when(F.col("entered_inside"), F.col("last_if_inside")).otherwise(F.col("last_if_outside")),
        F.col("start_before_chunk"),
    )
    # Commas outside quotes: split at quotes; outside segments alternate, starting with the first
    # segment when the line starts outside quotes and with the second when it starts inside.
    outside_commas = F.aggregate(
        F.transform(
            F.split(F.col("text"), '"', -1),
            lambda seg, i: F.when((i % 2 == 0) != F.col("inside"), _count_of(seg, ",")).otherwise(F.lit(0)),
        ),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return located.select(
        "file_id",
        record_line.cast("int").alias("record_line"),
        "line_no",
        "text",
        outside_commas.alias("commas"),
    )


def _field_value(field: Column) -> Column:
    quoted = field.startswith('"')
    closed = quoted & (F.length(field) >= 2) & field.endswith('"')
    inner = F.when(closed, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(
        F.substring(field, F.lit(2), F.length(field))
    )
    return (
        F.when(field == "", F.lit(None).cast("string"))
        .when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def _valid_number(value: Column, data_type) -> Column:
    """Whether non-NULL text is a number in decimal or exponent notation that fits ``data_type``."""
    if isinstance(data_type, DoubleType):
        return value.rlike(NUMBER_PATTERN) & (F.abs(value.try_cast("double")) < float("inf"))
    low, high = (F.lit(x).cast("decimal(38,15)") for x in _INT_RANGES[data_type])
    fits = F.coalesce(value.try_cast("decimal(38,15)").between(low, high), F.lit(False))
    return value.rlike(INTEGER_PATTERN) & fits | value.rlike(NUMBER_PATTERN) & _is_whole(value) & fits


def _is_whole(value: Column) -> Column:
    """Whether number text has no fraction, told from its digits: casts would round a long one away."""
    whole, fraction = (F.regexp_extract(value, MANTISSA_PATTERN, i) for i in (1, 2))
    digits = F.concat(whole, fraction)
    exponent = F.regexp_extract(value, EXPONENT_PATTERN, 1)
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    return (zeros == F.length(digits)) | F.coalesce(shift - F.length(fraction) + zeros >= 0, F.lit(False))


def _typed(value: Column, data_type) -> Column:
    if isinstance(data_type, DoubleType):
        return value.try_cast("double")
    return value.try_cast("decimal(38,15)").try_cast(data_type)


def parse_records(lines: DataFrame, schema: StructType = RAW_TRACKS_SCHEMA) -> DataFrame:
    """Every record with its fields decoded: file_id, line_no (record's first line), n_fields,
    fields (ARRAY<STRING>, only for records with the schema's field count) and error columns
    reason / bad_column (NULL for good records)."""
    per_line = record_lines(lines, schema)
    width = len(schema.fields)
    by_record = Window.partitionBy("file_id", "record_line")
    counted = per_line.withColumn("n_fields", F.sum("commas").over(by_record) + 1)

    # One aggregate per record (already grouped by the window's shuffle); only records with the
    # right field count collect their lines, so an unterminated quote never gathers a whole file.
    fits = F.col("n_fields") == width
    grouped = counted.groupBy("file_id", "record_line").agg(
        F.max("n_fields").alias("n_fields"),
        F.array_sort(F.collect_list(F.when(fits, F.struct("line_no", "text")))).alias("parts"),
    )
    text = F.concat(F.lit(","), F.array_join(F.transform("parts", lambda p: p["text"]), "\n"))
    fields = F.when(
        F.col("n_fields") == width, F.transform(F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1), _field_value)
    )
    # The fields come out of a one-element explode: a generator's output is a plain column to
    # the optimizer, so the extraction runs once per record instead of once per reference.
    records = grouped.select(
        "file_id",
        F.col("record_line").alias("line_no"),
        "n_fields",
        F.explode(F.array(fields)).alias("fields"),
    )

    checks = []
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, (IntegerType, LongType, DoubleType)):
            value = F.col("fields")[i]
            checks.append(F.when(value.isNotNull() & ~_valid_number(value, f.dataType), F.lit(f.name)))
    first_bad = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    return records.select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        "fields",
        F.when(F.col("n_fields") != width, F.lit("field_count"))
        .when(first_bad.isNotNull(), F.lit("bad_number"))
        .alias("reason"),
        F.when(F.col("n_fields") == width, first_bad).alias("bad_column"),
    )


def typed_rows(records: DataFrame, schema: StructType = RAW_TRACKS_SCHEMA) -> DataFrame:
    """Good records as typed rows in the schema's column order, then file_id and line_no."""
    good = records.where(F.col("reason").isNull())
    columns = []
    for i, f in enumerate(schema.fields):
        value = F.col("fields")[i]
        typed = value if f.dataType.typeName() == "string" else _typed(value, f.dataType)
        columns.append(typed.alias(f.name))
    return good.select(*columns, F.col("file_id").cast("bigint"), "line_no")


def record_errors(records: DataFrame) -> DataFrame:
    """Records that are not good: file_id, line_no, reason, bad_column."""
    return records.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "bad_column")


def _duckdb_records(header: str) -> str:
    return f"""
WITH l AS (
    SELECT file_id, line_no, CASE WHEN suffix(text, chr(13)) THEN left(text, length(text) - 1) ELSE text END AS t
    FROM export_lines
), p AS (
    SELECT *, coalesce(sum(length(t) - length(replace(t, '"', ''))) OVER (
                  PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 1
              AS inside
    FROM l
), k AS (
    SELECT *, CASE WHEN NOT inside THEN line_no END AS start_line
    FROM p WHERE inside OR (t <> '' AND t <> '{header}')
), r AS (
    SELECT *, max(start_line) OVER (PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS record_line
    FROM k
), rec AS (
    SELECT file_id, CAST(record_line AS INTEGER) AS line_no, string_agg(t, chr(10) ORDER BY line_no) AS record
    FROM r GROUP BY 1, 2
), f AS (
    SELECT file_id, line_no,
           list_transform(regexp_extract_all(',' || record, '{PLAIN_FIELD_PATTERN}', 1),
               lambda x: CASE WHEN x = '' THEN NULL
                         WHEN starts_with(x, '"') AND length(x) >= 2 AND suffix(x, '"')
                             THEN replace(x[2:length(x) - 1], '""', '"')
                         WHEN starts_with(x, '"') THEN replace(x[2:], '""', '"')
                         ELSE x END) AS fields
    FROM rec
)"""


def _duckdb_check(value: str, data_type) -> str:
    if isinstance(data_type, DoubleType):
        return f"regexp_full_match({value}, '{NUMBER_PATTERN[1:-2]}')"
    sql_type = "INTEGER" if isinstance(data_type, IntegerType) else "BIGINT"
    low, high = _INT_RANGES[data_type]
    whole, fraction = (f"regexp_extract({value}, '{MANTISSA_PATTERN}', {i})" for i in (1, 2))
    exponent = f"coalesce(TRY_CAST(regexp_extract({value}, '{EXPONENT_PATTERN}', 1) AS INTEGER), 0)"
    zeros = f"(length({whole} || {fraction}) - length(rtrim({whole} || {fraction}, '0')))"
    return (
        f"((regexp_full_match({value}, '{INTEGER_PATTERN[1:-2]}') AND TRY_CAST({value} AS {sql_type}) IS NOT NULL)"
        f" OR (regexp_full_match({value}, '{NUMBER_PATTERN[1:-2]}')"
        f" AND ({zeros} = length({whole} || {fraction}) OR {exponent} - length({fraction}) + {zeros} >= 0)"
        f" AND TRY_CAST({value} AS DOUBLE) BETWEEN {float(low)} AND {float(high)}))"
    )


def _duckdb_bad_column(schema: StructType) -> str:
    cases = []
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, (IntegerType, LongType, DoubleType)):
            value = f"fields[{i + 1}]"
            cases.append(f"WHEN {value} IS NOT NULL AND NOT {_duckdb_check(value, f.dataType)} THEN '{f.name}'")
    return "CASE " + " ".join(cases) + " END"


def _duckdb_typed(value: str, data_type) -> str:
    if isinstance(data_type, DoubleType):
        return f"TRY_CAST({value} AS DOUBLE)"
    sql_type = "INTEGER" if isinstance(data_type, IntegerType) else "BIGINT"
    return f"coalesce(TRY_CAST({value} AS {sql_type}), TRY_CAST(TRY_CAST({value} AS DOUBLE) AS {sql_type}))"


def _duckdb_parse_sql(schema: StructType = RAW_TRACKS_SCHEMA) -> str:
    columns = ", ".join(
        (f"fields[{i + 1}]" if f.dataType.typeName() == "string" else _duckdb_typed(f"fields[{i + 1}]", f.dataType))
        + f" AS {f.name}"
        for i, f in enumerate(schema.fields)
    )
    return (
        _duckdb_records(header_line(schema))
        + f"""
SELECT {columns}, CAST(file_id AS BIGINT) AS file_id, line_no
FROM f WHERE len(fields) = {len(schema.fields)} AND ({_duckdb_bad_column(schema)}) IS NULL
"""
    )


def _duckdb_errors_sql(schema: StructType = RAW_TRACKS_SCHEMA) -> str:
    return (
        _duckdb_records(header_line(schema))
        + f"""
SELECT CAST(file_id AS BIGINT) AS file_id, line_no,
       CASE WHEN len(fields) <> {len(schema.fields)} THEN 'field_count' ELSE 'bad_number' END AS reason,
       CASE WHEN len(fields) = {len(schema.fields)} THEN {_duckdb_bad_column(schema)} END AS bad_column
FROM f
WHERE len(fields) <> {len(schema.fields)} OR ({_duckdb_bad_column(schema)}) IS NOT NULL
"""
    )


# DuckDB statements over the ``export_lines`` view.
PARSE_TRACK_EXPORT_SQL = _duckdb_parse_sql()
EXPORT_RECORD_ERRORS_SQL = _duckdb_errors_sql()


def _inferred_type(values_valid: dict[str, bool]) -> str:
    for name in ("int", "bigint", "double", "boolean"):
        if values_valid[name]:
            return name
    return "string"


def infer_types(records: DataFrame, names: list[str]) -> DataFrame:
    """Records' fields typed by what their values allow: int, bigint, double, boolean or string.

    One aggregate counts, per column and candidate type, the non-NULL values that do not fit; the
    single result row decides each column's type. Records whose field count differs from the
    header's are left out.
    """
    fitting = records.where(F.size("fields") == len(names))
    checks = []
    for i, _ in enumerate(names):
        value = F.col("fields")[i]
        present = value.isNotNull()
        checks += [
            F.count_if(present & ~value.rlike(INTEGER_PATTERN) | present & value.try_cast("int").isNull()).alias(f"int_{i}"),
            F.count_if(present & ~value.rlike(INTEGER_PATTERN) | present & value.try_cast("bigint").isNull()).alias(
                f"bigint_{i}"
            ),
            F.count_if(present & ~value.rlike(NUMBER_PATTERN)).alias(f"double_{i}"),
            F.count_if(present & ~F.lower(value).isin("true", "false")).alias(f"boolean_{i}"),
        ]
    misfits = fitting.agg(*checks).first()
    columns = []
    for i, name in enumerate(names):
        kind = _inferred_type({t: misfits[f"{t}_{i}"] == 0 for t in ("int", "bigint", "double", "boolean")})
        value = F.col("fields")[i]
        columns.append((value if kind == "string" else value.try_cast(kind)).alias(name))
    return fitting.select(*columns)
