"""String comparison helpers that emulate a case-insensitive database collation."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters. Unlike ``upper``, this leaves non-ASCII letters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def collation_key(text: Column | str) -> Column:
    """Build a comparison key that ignores ASCII case and trailing spaces."""
    return ascii_upper(F.rtrim(text))
