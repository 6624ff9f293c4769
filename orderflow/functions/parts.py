"""Split full names and one-line addresses into their parts.

These are the shop's token rules for customer documents, written as native
column expressions so they run inside whole-stage code generation.

Names: ``t`` is the name split at every single space (empty tokens kept, no
trimming). A first token holding a dot is a title. First and last name are the
next two tokens; later tokens (suffixes) are dropped. A missing token is null;
a null name gives three empty strings.

Addresses: ``a`` is the address with line feeds made spaces. The street number
is the text before the first space when it is an integer, else the sentinel
9999999999. ``h`` is the text before the first comma split at single spaces:
the street name is ``h`` without its first and last token, the city its last
token. ``r`` is the text between the first and the next comma: its first word
is the state and its last word the postcode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_STREET_NUMBER = 9999999999


def split_name(full_name: Column) -> dict[str, Column]:
    """Title (``salulation``), first and last name of a full name."""
    t = F.split(full_name, " ", -1)
    first = F.get(t, 0)
    has_title = first.contains(".")
    k = F.when(has_title, F.lit(1)).otherwise(F.lit(0))
    missing = full_name.isNull()
    return {
        "salulation": F.when(missing, F.lit("")).when(has_title, first).otherwise(F.lit("")),
        "first_name": F.when(missing, F.lit("")).otherwise(F.get(t, k)),
        "last_name": F.when(missing, F.lit("")).otherwise(F.get(t, k + 1)),
    }


def flatten_address(full_address: Column) -> Column:
    """One-line address: each line feed becomes a space (CR stays); null gives ''."""
    return F.coalesce(F.translate(full_address, "\n", " "), F.lit(""))


def split_address(a: Column) -> dict[str, Column]:
    """Street number, street name, city, postcode and state of a one-line address."""
    first_token = F.substring_index(a, " ", 1)
    number = F.coalesce(
        F.when(first_token.rlike(r"^[+-]?[0-9]+$"), first_token.try_cast("bigint")),
        F.lit(NO_STREET_NUMBER).cast("bigint"),
    )
    h = F.split(F.substring_index(a, ",", 1), " ", -1)
    n = F.size(h)
    street_name = F.when(n >= 3, F.array_join(F.slice(h, 2, n - 2), " ")).otherwise(F.lit(""))
    city = F.element_at(h, -1)
    has_comma = a.contains(",")
    r = F.split(a, ",", -1).getItem(1)
    postcode = F.when(has_comma, F.regexp_extract(r, r"(\S+)\s*$", 1)).otherwise(F.lit(""))
    state = F.when(has_comma, F.regexp_extract(r, r"(\S+)", 1)).otherwise(F.lit(""))
    return {
        "street_number": number,
        "street_name": street_name,
        "city": city,
        "postcode": postcode,
        "state": state,
    }
