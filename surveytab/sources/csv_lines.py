"""Parse delivered CSV files that arrive as a table of text lines.

Each row of the input is one line of one file: (file_name, line_no, line).
Parsing is a projection with built-in functions, so it runs on every executor at
once and never sends a file through one task. Deliveries may order their columns
differently: each file's header says where its fields belong, and the headers
are joined to the lines as a small table. Lines whose field count differs from
their header's, or with an unclosed quote, are set aside as malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveytab.functions.expressions import DECIMAL_PATTERN, INTEGER_PATTERN, col_of

# Field texts read as missing values (the common CSV reader defaults).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
                  "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")

# A comma and the field after it, in which quoted parts may hold commas.
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'

# Most files whose headers are broadcast to every task.
MAX_BROADCAST_FILES = 1_000_000


def is_csv_name(name: Column) -> Column:
    """True for file names whose lower-cased form ends in '.csv'."""
    return F.lower(name).endswith(".csv")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once: re-delivered copies of a line are identical."""
    return lines.dropDuplicates(["file_name", "line_no"])


def missing_to_null(field: Column) -> Column:
    """NULL for a missing-value token, else the field text unchanged."""
    return F.when(field.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(field)


def unclosed_quote(line: Column) -> Column:
    """True when the line holds an odd number of double quotes."""
    return ((F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2) == 1


def split_fields(line: Column) -> Column:
    """The fields of a line without their enclosing quotes; a doubled quote inside stands for one."""
    def plain(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        return F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD)), plain)


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, names): the column names on line 1 of each file.

    A name that a file repeats gets a number (``q``, ``q.1``), and a field
    without a name is called by its place (``Unnamed: 3``). Case doesn't tell
    columns apart.
    """
    def unnamed(name: Column, i: Column) -> Column:
        return F.when(name == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(name)

    def numbered(name: Column, i: Column) -> Column:
        before = F.size(F.filter(F.slice("_names", F.lit(1), i), lambda other: F.lower(other) == F.lower(name)))
        return F.when(before > 0, F.concat(name, F.lit("."), before.cast("string"))).otherwise(name)

    first = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.ltrim("line", F.lit("\ufeff"))), unnamed).alias("_names"))
    return first.select("file_name", F.transform("_names", numbered).alias("names"))


def column_names(heads: DataFrame) -> list[str]:
    """All columns of all files: those of the first file by name, then what others add."""
    names = heads.select("file_name", F.posexplode("names").alias("at", "name")).groupBy(F.lower("name").alias("key")).agg(
        F.min(F.struct("file_name", "at", "name")).alias("first"))
    found = [r.name for r in names.orderBy("first").select("first.name").collect()]
    if not found:
        raise ValueError("no header line found")
    return found


def parse_lines(lines: DataFrame, heads: DataFrame, names: Sequence[str], default: bool = False) -> DataFrame:
    """Split lines into ``fields`` in the order of ``names``, with the ``reason`` if one is malformed, else NULL.

    A column that a file doesn't have is NULL. Lines of a file without a header
    are malformed too, or with ``default`` taken to have the given columns.
    """
    wanted = F.array(*[F.lit(n.lower()) for n in names])
    own = F.transform("names", F.lower)
    places = heads.select(F.col("file_name").alias("_file"), F.size("names").alias("_width"),
                          F.transform(wanted, lambda name: F.array_position(own, name).cast("int") - 1).alias("_places"))
    if heads.count() <= MAX_BROADCAST_FILES:
        places = F.broadcast(places)
    width, at = F.col("_width"), F.col("_places")
    if default:
        width, at = F.coalesce(width, F.lit(len(names))), F.coalesce(at, F.array(*[F.lit(i) for i in range(len(names))]))
    split = lines.join(places, F.col("file_name") == F.col("_file"), "left").withColumn("_fields", split_fields(F.col("line")))
    reason = (F.when(width.isNull(), F.lit("no_header")).when(unclosed_quote(F.col("line")), F.lit("unclosed_quote"))
              .when(F.size("_fields") != width, F.lit("field_count")))
    # Before the first field, get() finds nothing: there are the columns that a file lacks.
    return split.select(*lines.columns, F.transform(at, lambda i: F.get("_fields", i)).alias("fields"), reason.alias("reason"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def text_columns(parsed: DataFrame, names: Sequence[str], keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Well-formed lines as columns of text, missing-value tokens already NULL."""
    return parsed.where("reason is null").select(*keep, *[missing_to_null(F.col("fields")[i]).alias(n) for i, n in enumerate(names)])


def infer_types(text: DataFrame, names: Sequence[str]) -> dict[str, T.DataType]:
    """One aggregate pass: long if every value is an integer in its range, else double if
    every value is a decimal number, else string. An integer beyond the range of a
    long, such as a 20-digit id, keeps its column text, so no digit is lost."""
    aggs = []
    for n in names:
        c = col_of(n)
        integer, fits = c.rlike(INTEGER_PATTERN), c.try_cast("long").isNotNull()
        aggs.append(F.bool_and(c.isNull() | (integer & fits)).alias(f"i_{n}"))
        aggs.append(F.bool_and(c.isNull() | (c.rlike(DECIMAL_PATTERN) & (~integer | fits))).alias(f"d_{n}"))
    row = text.agg(*aggs).first()
    out: dict[str, T.DataType] = {}
    for n in names:
        is_int, is_dec = row[f"i_{n}"], row[f"d_{n}"]
        if is_int is None or is_int:
            out[n] = T.LongType()
        elif is_dec:
            out[n] = T.DoubleType()
        else:
            out[n] = T.StringType()
    return out


def typed(text: DataFrame, names: Sequence[str], schema: T.StructType | None = None,
          keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Text columns cast to their declared or inferred types; a value that does not fit becomes NULL."""
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else infer_types(text, names)
    return text.select(*keep, *[col_of(n).try_cast(t).alias(n) for n, t in types.items()])


def scan_csv_lines(lines: DataFrame, schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines into (rows, quarantine).

    rows: file_name, line_no and one typed column for each column that any
    header names; types are inferred in one pass unless ``schema`` declares
    columns and types. quarantine: the malformed lines with file_name, line_no,
    reason and the raw line.
    """
    delivered = unique_lines(lines.where(is_csv_name(F.col("file_name"))))
    heads = headers(delivered)
    names = [f.name for f in schema.fields] if schema is not None else column_names(heads)
    parsed = parse_lines(data_lines(delivered), heads, names)
    quarantine = parsed.where("reason is not null").select("file_name", "line_no", "reason", "line")
    return typed(text_columns(parsed, names), names, schema), quarantine
