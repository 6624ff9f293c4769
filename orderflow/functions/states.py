"""Accepted customer state codes."""

from __future__ import annotations

from pyspark.sql import Column

# The 50 US state codes plus DC, as accepted by the customer state data tests.
US_STATE_CODES = (
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT "
    "NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC"
).split()


def is_accepted_state(c: Column) -> Column:
    """True when the value is exactly one of the accepted codes; null for null."""
    return c.isin(US_STATE_CODES)
