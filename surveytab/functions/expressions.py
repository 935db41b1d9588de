"""Scalar Column expressions shared by every report.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Answer codes that mean "don't know / refused / not applicable".
DEFAULT_DK_CODES: tuple[float, ...] = (88, 98, 99, -1)

# Columns that describe the interview rather than answer a question; matched
# on the lower-cased column name.
SYSTEM_VARIABLES: tuple[str, ...] = ("record", "uuid", "source", "date")

# Instruction phrases removed from question texts, in the order they are tried.
TITLE_PHRASES: tuple[str, ...] = ("please select one", "select one", "tick one", "choose one")

# Characters stripped from both ends of a cleaned title.
TITLE_STRIP_CHARS = " :;,-"

# Characters a spreadsheet refuses in a sheet name, and the longest name allowed.
SHEET_NAME_BAD_CHARS = r"[\\/*?\[\]:]"
SHEET_NAME_MAX = 31

# A number written in plain decimal syntax, with optional surrounding whitespace.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Largest magnitude below which a whole double is printed through a long.
_WHOLE_LIMIT = 1e15

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric_type(dtype: T.DataType) -> bool:
    """True for integer, floating and decimal columns; booleans are not numeric."""
    return isinstance(dtype, NUMERIC_TYPES)


def col_of(name: str) -> Column:
    """Column reference that tolerates dots, spaces and backticks in survey headers."""
    return F.col("`" + name.replace("`", "``") + "`")


def double_text(x: Column) -> Column:
    """Text of a double: whole values without '.0', others as the shortest decimal, NaN as NULL."""
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(_WHOLE_LIMIT))
    return (F.when(F.isnan(x), F.lit(None).cast("string"))
            .when(whole, x.cast("long").cast("string"))
            .otherwise(x.cast("string")))


def stub_text(c: Column, dtype: T.DataType) -> Column:
    """Render an answer as the text used for stubs and codebook keys.

    Integers print as digits, whole doubles without '.0' (4.0 -> '4'), other
    doubles as their shortest decimal, NaN as NULL, text unchanged.
    """
    if isinstance(dtype, INTEGRAL_TYPES):
        return c.cast("string")
    if isinstance(dtype, FRACTIONAL_TYPES):
        return double_text(c.cast("double"))
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def number_value(c: Column, dtype: T.DataType) -> Column:
    """The answer as a double, NULL when it is missing, NaN or not a number."""
    if is_numeric_type(dtype):
        d = c.cast("double")
        return F.when(~F.isnan(d), d)
    if isinstance(dtype, T.StringType):
        return parse_number(c)
    return F.lit(None).cast("double")


def parse_number(text: Column) -> Column:
    """Parse text in plain decimal syntax as a double; anything else gives NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text, F.lit(" \t\n\r\f")).try_cast("double"))


def normalize_code(code: Column) -> Column:
    """Codebook code as stub text: numbers print like answers ('1.0' -> '1'), text is kept."""
    num = parse_number(code)
    return F.when(num.isNotNull(), double_text(num)).otherwise(code)


def dk_test(num: Column, dk_codes: Iterable[float] = DEFAULT_DK_CODES) -> Column:
    """True when a numeric answer is a DK code, False otherwise (including NULL)."""
    codes = [float(x) for x in dk_codes]
    if not codes:
        return F.lit(False)
    return F.coalesce(num.isin(*codes), F.lit(False))


def round_half_even(x: Column, places: int) -> Column:
    """NumPy-style rounding: scale by 10**places, round half to even, unscale.

    ``+ 0.0`` clears a negative zero so results compare equal to 0.0.
    """
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def percent(n: Column, base: Column) -> Column:
    """n / base * 100 in that operand order, NULL when the base is zero or NULL."""
    return F.when(base > 0, n.cast("double") / base.cast("double") * F.lit(100.0))


def format_cell(n: Column, base: Column) -> Column:
    """Crosstab cell text 'n (p.p%)', or '0 (0.0%)' for an empty column."""
    pct = percent(n, base)
    return (F.when(F.coalesce(base, F.lit(0)) == 0, F.lit("0 (0.0%)"))
            .otherwise(F.concat(n.cast("long").cast("string"), F.lit(" ("),
                                F.format_number(pct, 1), F.lit("%)"))))


def percent_text(pct: Column) -> Column:
    """A rounded percentage as unpadded text with a percent sign: 27.3 -> '27.3%', 50 -> '50.0%'."""
    return F.concat(pct.cast("string"), F.lit("%"))


def clean_title(text: Column, ignore_case: bool = False) -> Column:
    """Remove answer instructions and stray punctuation from a question text.

    NULL or blank gives ''. The text is stripped; each instruction phrase found
    in any case is removed once where it appears in lower case (or in any case
    when ``ignore_case``); then spaces and ':;,-' are stripped from both ends.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    for phrase in TITLE_PHRASES:
        flags = "(?is)" if ignore_case else "(?s)"
        removed = F.regexp_replace(t, flags + r"^(.*?)" + phrase, "$1")
        t = F.when(F.lower(t).contains(phrase), removed).otherwise(t)
    t = F.regexp_replace(t, r"^[ :;,\-]+|[ :;,\-]+$", "")
    return F.when(text.isNull() | (F.regexp_replace(text, r"\s", "") == ""), F.lit("")).otherwise(t)


def sheet_name(name: Column, position: Column) -> Column:
    """Spreadsheet-safe table name: bad characters to '_', first 31 characters, stripped.

    An empty result becomes 'Table_<position>'.
    """
    cut = F.substring(F.regexp_replace(name, SHEET_NAME_BAD_CHARS, "_"), 1, SHEET_NAME_MAX)
    stripped = F.regexp_replace(cut, r"^\s+|\s+$", "")
    return F.when(stripped == "", F.concat(F.lit("Table_"), position.cast("string"))).otherwise(stripped)


def unique_sheet_name(name: Column, position: Column, first_position: Column) -> Column:
    """Keep a table name unique ignoring case.

    ``first_position`` is the smallest position sharing this name ignoring case;
    every later table gets '_<position>' appended, its stem cut so the result
    stays within 31 characters.
    """
    suffix = F.concat(F.lit("_"), position.cast("string"))
    stem = F.left(name, F.lit(SHEET_NAME_MAX) - F.length(suffix))
    return F.when(position == first_position, name).otherwise(F.concat(stem, suffix))
