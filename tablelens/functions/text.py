"""Text expressions: whitespace stripping and comma-list fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default: the Unicode White_Space set
# (tab, line feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space) plus
# the information separators U+001C to U+001F.
STRIP_CHARACTERS = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text, case and NULL are kept.

    ``btrim`` with an explicit character set stays inside whole-stage codegen and, unlike
    ``trim``, also removes no-break and other Unicode spaces. A value made only of such
    characters becomes the empty string.
    """
    return F.btrim(c, F.lit(STRIP_CHARACTERS))


def list_length(c: Column) -> Column:
    """Items in a comma-separated list: commas plus one, so NULL and '' count as one item."""
    return F.coalesce(F.length(c) - F.length(F.replace(c, F.lit(","), F.lit(""))), F.lit(0)) + 1


def list_first(c: Column) -> Column:
    """Text before the first comma (all of it when there is none), not trimmed again."""
    return F.substring_index(c, ",", 1)
