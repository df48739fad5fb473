"""String expressions with the semantics the export format needs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a trim of export fields removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# A message starts with a date of one- or two-digit parts and a comma.
HEADER_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2},"

# The same in square brackets, together with the time.
BRACKETED_HEADER_PATTERN = r"^\[[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2},[^\]]*\]"

DATE_PARTS_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,2})$"


def strip_controls(col: Column) -> Column:
    """Remove characters U+0000-U+0020 at both ends (tabs and newlines too)."""
    return F.trim(col, F.lit(CONTROL_AND_SPACE))


def drop_leading_bom(col: Column) -> Column:
    """Remove one byte-order mark at the start of a string."""
    return F.regexp_replace(col, "^\\x{FEFF}", "")


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def is_header_line(col: Column) -> Column:
    return col.rlike(HEADER_PATTERN)


def is_bracketed_header(col: Column) -> Column:
    return col.rlike(BRACKETED_HEADER_PATTERN)


def smiley_token(col: Column, smileys: str) -> Column:
    """True when a token consists only of the given smileys."""
    return col.rlike("^[" + smileys + r"]+\z")


def parse_export_date(date_raw: Column, day_first: Column) -> Column:
    """Calendar date of a raw 'a/b/yy' string; year 20yy; null when invalid.

    ``day_first`` selects d/M/yy over M/d/yy per row.
    """
    a = F.regexp_extract(date_raw, DATE_PARTS_PATTERN, 1)
    b = F.regexp_extract(date_raw, DATE_PARTS_PATTERN, 2)
    y = F.regexp_extract(date_raw, DATE_PARTS_PATTERN, 3)
    month = F.when(day_first, b).otherwise(a)
    day = F.when(day_first, a).otherwise(b)
    iso = F.concat(F.lit("20"), F.lpad(y, 2, "0"), F.lit("-"), month, F.lit("-"), day)
    return F.when(date_raw.rlike(DATE_PARTS_PATTERN), F.try_to_date(iso, "yyyy-M-d"))
