"""Text comparison rules of the warehouse.

Source systems write codes and keys in mixed case and pad them with trailing spaces, and the
warehouse treats ``'usa '`` and ``'USA'`` as the same value.  ``match_key`` is the normal form used
for every such comparison, join and grouping, so that equal keys always meet in the same shuffle
partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Upper-cased text without trailing spaces: equality ignoring case and trailing padding."""
    return F.upper(F.rtrim(col_of(c)))


def outer_trim(c: Column | str) -> Column:
    """Removes leading and trailing spaces only (tabs and other white space are kept)."""
    return F.trim(col_of(c))
