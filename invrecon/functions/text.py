"""Column expressions for the feeds' value rules.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet cells that mean "no value". Compared exactly, without trimming.
NA_TOKENS = ["NA", "N/A", "null", "NULL", "nan", "n/a", "#N/A", ""]


def na_to_null(col: Column | str) -> Column:
    """The cell, or null when it is one of the NA tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _accent_table() -> tuple[str, str]:
    """Latin letters with accents and their base letters.

    Rule: every letter in U+00C0..U+024F and U+1E00..U+1EFF whose canonical decomposition is an
    ASCII letter followed only by combining marks maps to that ASCII letter.
    Letters that do not decompose (such as Ø or ß) are left alone and the
    slug rule later drops them.
    """
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        base, marks = decomposed[0], decomposed[1:]
        if (len(decomposed) > 1 and base.isascii() and base.isalpha()
                and all(unicodedata.combining(m) for m in marks)):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def slug(col: Column | str) -> Column:
    """URL-safe key: accents removed, lower case, runs outside [a-z0-9] to '-'."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(F.translate(c, ACCENTED, UNACCENTED), r"\p{M}+", "")   # accents written as marks
    s = F.lower(s)
    s = F.regexp_replace(s, r"(?<=[0-9]),(?=[0-9])", "")
    s = F.regexp_replace(s, r"[^a-z0-9]+", "-")
    return F.regexp_replace(s, r"^-+|-+$", "")


def device_key(hostname: Column | str, address: Column | str) -> Column:
    """``hostname/ip``; null when either part is null (``concat`` keeps nulls)."""
    h = F.col(hostname) if isinstance(hostname, str) else hostname
    a = F.col(address) if isinstance(address, str) else address
    return F.concat(h, F.lit("/"), a)


def host_cidr(address: Column | str) -> Column:
    """The address with ``/32`` appended, without validating it."""
    a = F.col(address) if isinstance(address, str) else address
    return F.concat(a, F.lit("/32"))


def series(label: Column | str) -> Column:
    """The first run of four ASCII digits in a label, or null."""
    c = F.col(label) if isinstance(label, str) else label
    return F.nullif(F.regexp_extract(c, r"([0-9]{4})", 1), F.lit(""))


def str_pad_right(col: Column, width: int) -> Column:
    """Left-aligned in ``width`` characters; longer values are kept whole."""
    return F.format_string(f"%-{width}s", col)


def str_pad_left(col: Column, width: int) -> Column:
    """Right-aligned in ``width`` characters; longer values are kept whole."""
    return F.format_string(f"%{width}s", col)


def trimmed_whole_number(col: Column | str) -> Column:
    """The trimmed text read as a whole number, else null (never raises)."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
