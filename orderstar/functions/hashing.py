"""Record fingerprints for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker for a NULL field; a present field is written as "<length>:<value>", so
# no present value can be confused with it or with a value in another field.
NULL_FIELD = "~"


def record_hash(*cols: Column) -> Column:
    """MD5 of the fields, each length-prefixed, NULL written as a marker.

    Equal tuples (NULL equal to NULL) give equal hashes; ('a', NULL) and
    (NULL, 'a') differ, which a plain multi-column hash would not guarantee.
    """
    fields = [
        F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit(NULL_FIELD))
        for c in cols
    ]
    return F.md5(F.concat_ws("|", *fields))
