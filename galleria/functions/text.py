"""Text normalization for matching customer records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER_EMAIL_SUFFIX = ".invalid"


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase the text, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def normalize_email(email: Column | str) -> Column:
    """Apply ``normalize_text`` to an email. Placeholders identify no one, so they become null."""
    normalized = normalize_text(email)
    return F.when(~normalized.endswith(PLACEHOLDER_EMAIL_SUFFIX), normalized)
