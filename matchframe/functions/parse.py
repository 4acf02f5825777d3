"""Parsing of raw CSV / JSON text cells into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: ASCII blanks and
# controls, next line, no-break spaces and the Unicode space separators.
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# What a plain decimal number inside optional outer blanks is written with.  A cast of such
# text takes decimal numbers only: words, hexadecimals and suffixes need other characters.
_NUMBER_CHARACTERS = "0123456789.+-eE \t\n\r\x0b\x0c"

# Kickoffs outside 1678-01-01 .. 2261-12-31 (UTC) are treated as unreadable.
MIN_EPOCH_SECONDS = -9214560000.0   # 1678-01-01T00:00:00Z
MAX_EPOCH_SECONDS = 9214646400.0    # 2262-01-01T00:00:00Z (exclusive)

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_KICKOFF_TEXT = r"^([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{4}) - ([0-9]{1,2}):([0-9]{2})([AaPp][Mm])$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c) -> Column:
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def to_number(c) -> Column:
    """Text cell -> double, or NULL for junk (``N/A``, ``2,5``, ``1d``, ``nan``, ``∞``).

    Overflow (``1e400``) parses to infinity here; :func:`finite` turns it into
    NULL in the next projection, so each cell is parsed once.
    """
    text = _col(c)
    return F.when(F.ltrim(text, F.lit(_NUMBER_CHARACTERS)) == "", text.try_cast("double"))


def finite(c) -> Column:
    """NULL for infinite values."""
    col = _col(c)
    return F.when(F.abs(col) < F.lit(float("inf")), col)


def trim_name(c) -> Column:
    """Team name without outer Unicode white space; empty -> NULL.  Case is kept."""
    text = strip_outer_space(c)
    return F.when(F.length(text) > 0, text)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double) -> UTC timestamp; NULL outside the supported years."""
    ok = (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds < F.lit(MAX_EPOCH_SECONDS))
    return F.when(ok, F.timestamp_micros((seconds * F.lit(1_000_000)).cast("long")))


def kickoff_from_text(c) -> Column:
    """``Aug 10 2018 - 7:00pm`` -> UTC timestamp.

    Month in any case, day and 12-hour clock hour with or without a leading zero,
    two-digit minutes, am/pm in any case.  Other text or impossible dates -> NULL.
    """
    text = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _KICKOFF_TEXT, i)

    matched = text.rlike(_KICKOFF_TEXT)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(part(1))).cast("int")
    hour12 = part(4).try_cast("int")
    minute = part(5).try_cast("int")
    pm = F.lower(part(6)) == F.lit("pm")
    hour = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    valid = matched & (month > 0) & hour12.between(1, 12) & minute.between(0, 59)
    return F.when(
        valid,
        F.try_make_timestamp(
            part(3).try_cast("int"), month, part(2).try_cast("int"), hour, minute, F.lit(0), F.lit("UTC")
        ),
    )
