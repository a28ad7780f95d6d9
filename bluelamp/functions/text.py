"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(value: Column) -> Column:
    """Percent-encode UTF-8 text as a URL query value, keeping only letters, digits and ``-._~``.

    Spark's ``url_encode`` follows HTML form encoding; three fix-ups give RFC 3986 output:
    a space becomes ``%20`` (form encoding writes ``+`` and encodes a real plus as ``%2B``),
    ``*`` becomes ``%2A`` and ``~`` stays literal.
    """
    encoded = F.url_encode(value)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
