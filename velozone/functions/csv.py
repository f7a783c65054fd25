"""CSV text helpers for raw delivered lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the field after it; commas between double quotes belong to the field, and a
# quote that is never closed runs to the end of the line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, split on commas outside double quotes (trailing empties kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def field_count(line: Column) -> Column:
    """Number of fields: commas outside quoted sections plus one."""
    return F.size(split_fields(line))


def clean_field(field: Column) -> Column:
    """Trim blanks and remove surrounding double quotes."""
    return F.trim(F.regexp_replace(F.trim(field), r'^"(.*)"$', "$1"))
