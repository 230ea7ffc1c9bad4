"""Identifier normalization for matching despite case and padding differences."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_identifier(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters.

    Non-ASCII letters keep their case, since case folding could merge distinct identifiers.
    """
    trimmed = F.trim(text)
    is_ascii = F.length(trimmed) == F.octet_length(trimmed)
    # For ASCII input, ``lower`` gives the same result as ``translate`` and is much faster.
    return F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
