"""Column builders for cleaning raw CSV text: splitting, unquoting, stripping, keys and numbers.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftpanel.schema import KEY_WIDTH, MEASURE_TYPE

# A comma and the CSV field after it: runs of plain characters and double-quoted segments (a
# doubled quote is two adjacent segments), optionally ending in a quote that is never closed.
# Lines are matched with a comma put in front, so every match consumes at least that comma and
# an empty first field cannot make the matcher skip ahead. Possessive quantifiers keep the Java
# matcher linear and its stack flat on long quoted prose.
CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+(?:"[^"]*+)?)'

# White space stripped from the ends of cells: ASCII white space, next-line, and every Unicode
# space and line or paragraph separator (no-break, ogham, en/em and other widths, narrow
# no-break, medium mathematical, ideographic).
SPACE_CHARACTERS = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into its raw fields, honouring double quotes.

    Lines without any quote take the fast literal split; the rest go through the quote-aware
    pattern. A trailing comma yields a trailing empty field in both paths.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    )


def unquote(field: Column) -> Column:
    """Drop the enclosing quotes of a quoted field and undouble the quotes inside it."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def quote_count(line: Column) -> Column:
    """Number of double-quote characters in a line; odd means a quote is left open."""
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.btrim(text, F.lit(SPACE_CHARACTERS))


def clean_label(text: Column) -> Column:
    """Stripped text, with an empty result turned into NULL."""
    stripped = strip_space(text)
    return F.when(stripped != "", stripped)


def pad_code(code: Column, width: int = KEY_WIDTH) -> Column:
    """Left-pad a code with zeros when it is shorter than ``width``; longer codes stay whole."""
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def normalize_key(raw: Column, width: int = KEY_WIDTH) -> Column:
    """Raw key text to the join key: stripped, blank to NULL, short codes zero-padded."""
    return pad_code(clean_label(raw), width)


def parse_decimal(text: Column, to_type: str = MEASURE_TYPE) -> Column:
    """Exact decimal from text; junk and numbers too wide for ``to_type`` become NULL.

    The syntax check comes first so that spellings a cast might accept loosely never reach
    it; the cast itself rounds extra fraction digits half away from zero.
    """
    stripped = strip_space(text)
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast(to_type))
