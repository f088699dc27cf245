"""String expressions for blank checks, tag normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def tag_set(tags: Column | str) -> Column:
    """Trim, lowercase and deduplicate tags, dropping null and empty values."""
    normalized = F.transform(tags, lambda tag: F.lower(F.trim(tag)))
    return F.array_distinct(F.filter(normalized, lambda tag: tag != ""))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words of two or more Unicode letters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,}"), 0)
