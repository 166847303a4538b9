"""Free-form collection dates parsed against a closed, ordered pattern list.

Each pattern is a regular expression over the stripped, space-collapsed text
that captures year, month and day; the first pattern whose shape matches and
whose parts name a real calendar date wins. Month names are English, matched
without regard to case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.text import collapse_spaces

# English month names and their three-letter abbreviations.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
_ABBREV = "|".join(m[:3] for m in MONTHS)
_FULL = "|".join(MONTHS)

_Y = r"([0-9]{4})"
_N = r"([0-9]{1,2})"
_MON = rf"({_FULL}|{_ABBREV})"
_MMM = rf"({_ABBREV})"

# Accepted patterns, in the order they are tried:
#   yyyy-M-d, yyyy/M/d, d/M/yyyy, M/d/yyyy, d-M-yyyy, M-d-yyyy, d.M.yyyy,
#   M.d.yyyy, MMM d yyyy, MMMM d yyyy, MMM d, yyyy, MMMM d, yyyy,
#   d MMM yyyy, d MMMM yyyy, d-MMM-yyyy
# Patterns that differ only in field order share one shape: a regular
# expression with three groups, read once, then tried in each (year, month,
# day) group order. MMM and MMMM share a shape, since a month word is either
# an abbreviation or a full name.
DATE_SHAPES = [
    (rf"{_Y}-{_N}-{_N}", [(1, 2, 3)]),
    (rf"{_Y}/{_N}/{_N}", [(1, 2, 3)]),
    (rf"{_N}/{_N}/{_Y}", [(3, 2, 1), (3, 1, 2)]),
    (rf"{_N}-{_N}-{_Y}", [(3, 2, 1), (3, 1, 2)]),
    (rf"{_N}\.{_N}\.{_Y}", [(3, 2, 1), (3, 1, 2)]),
    (rf"{_MON} {_N} {_Y}", [(3, 1, 2)]),
    (rf"{_MON} {_N}, {_Y}", [(3, 1, 2)]),
    (rf"{_N} {_MON} {_Y}", [(3, 2, 1)]),
    (rf"{_N}-{_MMM}-{_Y}", [(3, 2, 1)]),
]


def _month_number(part: Column) -> Column:
    """'1'..'12' as they are; an English month name (any case) as its number."""
    lookup = {}
    for i, name in enumerate(MONTHS, 1):
        lookup[name] = i
        lookup[name[:3]] = i
    names = F.create_map(*[F.lit(x) for kv in lookup.items() for x in kv])
    return F.coalesce(F.try_element_at(names, F.lower(part)), part.try_cast("int"))


def date_from_collapsed(text: Column, shapes=DATE_SHAPES) -> Column:
    """Date from text already stripped and space-collapsed (see ``collapse_spaces``).

    Pass a column reference rather than an expression: the text is read by
    every shape, and a reference keeps the generated code small. A shape that
    does not match yields empty groups, hence no date.
    """
    candidates = []
    for regex, orders in shapes:
        full = rf"(?i)^{regex}$"
        groups = {i: F.regexp_extract(text, full, i) for i in (1, 2, 3)}
        for yi, mi, di in orders:
            iso = F.format_string("%04d-%02d-%02d", groups[yi].try_cast("int"),
                                  _month_number(groups[mi]), groups[di].try_cast("int"))
            candidates.append(F.call_function("try_to_date", iso, F.lit("yyyy-MM-dd")))
    return F.coalesce(*candidates)


def with_parsed_date(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``, the date parsed from text column ``source``, in two projections."""
    tmp = f"__{target}_text"
    staged = df.withColumn(tmp, collapse_spaces(F.coalesce(F.col(source), F.lit(""))))
    return staged.withColumn(target, date_from_collapsed(F.col(tmp))).drop(tmp)
