"""Text normalisation for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_text(text: Column) -> Column:
    """Lowercase the text, collapse whitespace and trim it. Null becomes an empty string.

    Accents, punctuation and Unicode form are preserved because they can distinguish two locations.
    """
    return F.lower(
        F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\r\n]+", " "))
    )
