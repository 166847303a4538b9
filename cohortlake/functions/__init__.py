"""Column expressions shared by the cleaners and decoders (all JVM-side)."""

from cohortlake.functions.text import blank, collapse_spaces, strip, strip_between
from cohortlake.functions.numbers import fraction, is_integer, to_double, to_int, to_long
from cohortlake.functions.dates import date_from_collapsed, with_parsed_date

__all__ = [
    "blank", "collapse_spaces", "strip", "strip_between",
    "fraction", "is_integer", "to_double", "to_int", "to_long",
    "date_from_collapsed", "with_parsed_date",
]
