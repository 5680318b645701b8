"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"\s+"
# Whitespace including the no-break space and other Unicode separators.
ANY_SPACE_RUN = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def clean_whitespace(c: Column) -> Column:
    """Trim spaces at both ends, then collapse every whitespace run to one space.

    Trimming removes only the space character, so a leading tab or trailing
    newline survives as a single space, as the cleaning step has always done.
    """
    return F.regexp_replace(F.trim(c), WHITESPACE_RUN, " ")


def squeeze_all_space(c: Column) -> Column:
    """Collapse runs of any whitespace, no-break spaces included, and trim."""
    return F.trim(F.regexp_replace(c, ANY_SPACE_RUN, " "))


def title_case(c: Column) -> Column:
    """Each word's first letter upper case, the rest lower case.

    A word starts after a space; ``initcap`` does exactly this on the JVM.
    """
    return F.initcap(c)
