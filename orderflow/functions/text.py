"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing space characters only; tabs and other white space stay."""
    return F.trim(c)


def normalise_text(c: Column) -> Column:
    """Strip white space at both ends, collapse inner runs to one space, fold case.

    Used to compare names and addresses typed by people; Unicode white space and
    Unicode lower case are both honoured by the JVM regex and ``lower``.
    """
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
