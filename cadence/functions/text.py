"""Column functions over the free-text fields of the activity log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_id_int(user_id: Column | str) -> Column:
    """A user id as a 32-bit integer; null unless the text is one."""
    return _c(user_id).try_cast("int")


def known_user(user_id: Column | str) -> Column:
    """True for a logged-in user id: not null and not the empty string."""
    u = _c(user_id)
    return u.isNotNull() & (u != F.lit(""))


def region_codes(location: Column | str) -> Column:
    """Distinct region codes of a "Town, RG-RG" location.

    The region part is the text after the last comma, trimmed, with codes
    joined by '-'. A null location, or one without a comma, gives one null code.
    """
    loc = _c(location)
    part = F.trim(F.substring_index(loc, ",", -1))
    return F.when(
        loc.isNotNull() & (F.instr(loc, ",") > 0), F.array_distinct(F.split(part, "-"))
    ).otherwise(F.array(F.lit(None).cast("string")))


def platform(user_agent: Column | str) -> Column:
    """Device platform of a user agent: the text after its first '(' up to the
    first ';' or ')', trimmed. Null when there is no '('."""
    ua = _c(user_agent)
    inner = F.regexp_extract(ua, r"\(([^;)]*)", 1)
    return F.when(F.instr(ua, "(") > 0, F.trim(inner))


def normalized(text: Column | str) -> Column:
    """Text with outer white space removed and letters in lower case."""
    return F.lower(F.regexp_replace(_c(text), r"^\s+|\s+$", ""))
