"""Text building blocks as Spark Column expressions.

Everything here stays JVM-side; the HTML text extraction lives in `jobsift.functions.html`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: the Unicode White_Space set plus
# the four ASCII separators 0x1c-0x1f. Derived from Python itself so it cannot drift.
STRIP_CHARS = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces included)."""
    return F.btrim(col_of(c), F.lit(STRIP_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """'' becomes null, so `coalesce` gives the "a or b" fallback of the rules."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def first_present(*cols: Column) -> Column:
    """First value that is neither null nor ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def is_blank(c: Column | str) -> Column:
    """Null or ''."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def lower_or_empty(c: Column | str) -> Column:
    return F.lower(F.coalesce(col_of(c), F.lit("")))


def contains_any(lowered: Column, phrases: Iterable[str]) -> Column:
    """OR of plain substring tests; keeps whole-stage codegen (no lambda, no regex)."""
    out = None
    for p in phrases:
        test = lowered.contains(p)
        out = test if out is None else (out | test)
    return out if out is not None else F.lit(False)


def title_case_runs(c: Column | str) -> Column:
    """Each run of letters gets an upper-case first letter and a lower-case rest.

    'acme-labs' -> 'Acme-Labs', '10xgenomics' -> '10Xgenomics'. Plain `initcap`
    only splits on spaces, so the value is cut into letter and non-letter runs first.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))),
        "",
    )


# ISO-8601 calendar date, optional time and zone. Spark's cast alone also takes
# '2026' and '2026-7-1', which are not ISO dates, so the shape is checked first.
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; null when missing or unparseable.

    Text without an offset is read as UTC (the session zone is pinned to UTC).
    """
    c = col_of(c)
    return F.when(c.rlike(_ISO_SHAPE), F.try_to_timestamp(c))


LAST_SECOND = 253_402_300_800  # 10000-01-01


def epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds, perhaps with a fraction, to a timestamp; null when absent, 0, not a number or past the year 9999."""
    secs = col_of(c).try_cast("decimal(38,6)")
    kept = F.when((secs != F.lit(0)) & (F.abs(secs) < F.lit(LAST_SECOND)), secs)
    return F.timestamp_seconds(kept.cast("decimal(18,6)"))
