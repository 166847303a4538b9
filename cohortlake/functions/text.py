"""Whitespace handling for text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: Unicode White_Space plus the
# ASCII information separators 0x1c-0x1f. Spark's trim removes spaces only.
_WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)\A{_WS}+|{_WS}+\z"
_RUN_RE = rf"(?U){_WS}+"


# The same characters listed one by one: tab to carriage return, the separators 0x1c-0x1f,
# space, next line, no-break space, ogham space mark, the spaces U+2000-U+200A, line and
# paragraph separators, narrow no-break space, medium mathematical space, ideographic space.
_WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
             + "".join(chr(c) for c in range(0x2000, 0x200B))
             + "\u2028\u2029\u202f\u205f\u3000")


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind.

    A cell whose first and last characters are not white space is returned as
    it is without running the expression; that is most cells.
    """
    ws = F.lit(_WS_CHARS)
    clean_ends = ((F.instr(ws, F.substring(c, 1, 1)) == 0)
                  & (F.instr(ws, F.substring(c, -1, 1)) == 0))
    return F.when(clean_ends, c).otherwise(F.regexp_replace(c, _STRIP_RE, ""))


def strip_between(c: Column, opening: str, closing: str) -> Column:
    """Strip the text between each ``opening`` and the next ``opening`` or ``closing``."""
    ends = f"{opening}{closing}"
    return F.regexp_replace(c, rf"(?U){opening}{_WS}*+([^{ends}]*?){_WS}*+(?=[{ends}])", f"{opening}$1")


def collapse_spaces(c: Column) -> Column:
    """Strip, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip(c), _RUN_RE, " ")


def blank(c: Column) -> Column:
    """'' becomes NULL."""
    return F.nullif(c, F.lit(""))
