"""Lenient typing of payload text: values that do not parse become null.

Bronze keeps every value as text.  Typed views read it back with these rules,
which never fail a query (ANSI mode stays on for everything else):

* numbers: surrounding spaces ignored; an optional sign, digits, and an
  optional point followed by digits.  ``N/A``, ``1,250.00``, ``$12``, ``7.5%``
  and the empty string are null.  Decimals round half up to the target scale.
* whole numbers: the same without a point.
* dates: ``yyyy-MM-dd`` only (``03/14/2024`` and spaces around are null), impossible dates null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def to_int(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("int"))


def to_bigint(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def to_date(c: Column, allow_midnight_time: bool = False) -> Column:
    t = c
    if allow_midnight_time:
        t = F.regexp_replace(t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) 00:00:00$", "$1")
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def agency_number(c: Column) -> Column:
    """Agency code as a number when it is all digits after trimming, else null.

    ``00042`` and ``42`` are one agency.
    """
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("decimal(38,0)").try_cast("bigint"))


def payload_entries(payload: Column) -> Column:
    """The payload's pairs as ``array<struct<key,value>>`` with keys lower-cased once.

    Text values; feeds keys to :func:`field_ci`.
    """
    entries = F.map_entries(F.from_json(payload, "map<string,string>"))
    return F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))


def field_ci(entries: Column, name: str) -> Column:
    """Value of the first key equal to ``name`` ignoring case, else null.

    ``entries`` come from :func:`payload_entries` (keys already lower-cased).  Where a filter on
    several fields moves below the parse, Spark parses a row once for all of them; inside a
    function with a lambda, such as ``filter``, it would parse the row again for each use.
    """
    return F.get(entries, F.array_position(entries["key"], name.lower()) - 1)["value"]
