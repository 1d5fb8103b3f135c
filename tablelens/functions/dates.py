"""Lenient parsing of release years and publication dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
_PARTIAL_DATE = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"


def parse_whole_number(c: Column) -> Column:
    """Text holding a whole number ('2019', '-5', '2019.0') as bigint; anything else is NULL.

    The pattern guard keeps inputs such as '12d' or 'TV 2019' from being read as numbers,
    and the integer part goes through ``try_cast`` so an overflow also gives NULL.
    """
    digits = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(c.rlike(_WHOLE_NUMBER), digits.try_cast("bigint"))


def parse_partial_date(c: Column) -> Column:
    """'yyyy', 'yyyy-mm' or 'yyyy-mm-dd' naming a real day as a date; a missing month or day
    is taken as 1. Impossible days ('2019-02-30') and other text give NULL."""
    return F.when(c.rlike(_PARTIAL_DATE), c.try_cast("date"))
