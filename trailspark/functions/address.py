"""Reading the address fields the trip tables use from a place's address map or JSON reply.

Values are taken exactly as stored: no trimming, case folding or Unicode
normalisation, and an empty string stays a value. A missing key gives null.
``city`` falls back to ``town`` only when the ``city`` key is absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailspark.schemas import ADDRESS_COLUMNS

# Keys read straight from the address; city is derived (city, else town).
DIRECT_KEYS = ["country", "state", "suburb", "neighbourhood", "postcode"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def address_fields(address: str | Column) -> list[Column]:
    """The six address columns (country, state, city, suburb, neighbourhood, postcode) of a map column."""
    m = _col(address)
    fields = {k: F.try_element_at(m, F.lit(k)) for k in DIRECT_KEYS}
    fields["city"] = F.when(F.map_contains_key(m, F.lit("city")), F.try_element_at(m, F.lit("city"))).otherwise(
        F.try_element_at(m, F.lit("town"))
    )
    return [fields[k].alias(k) for k in ADDRESS_COLUMNS]
