"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Normalize text for warehouse comparisons by lowercasing it and trimming trailing spaces.

    Accents and leading spaces remain significant.
    """
    return F.lower(F.rtrim(text))


def concat_non_null(*parts: Column) -> Column:
    """Concatenate strings, treating nulls as empty."""
    return F.concat_ws("", *parts)


def full_name(forename: Column, surname: Column) -> Column:
    """Join forename and surname with a space. The space is kept even if either is null."""
    return concat_non_null(forename, F.lit(" "), surname)


def initials(*names: Column) -> Column:
    """Concatenate the first character of each name after trimming spaces."""
    return concat_non_null(*(F.substring(F.trim(name), 1, 1) for name in names))


def has_latin_letter(text: Column) -> Column:
    """Check whether the text contains a Latin letter, including accented letters."""
    return text.rlike(r"[\p{IsLatin}&&\p{L}]")


def split_tags(text: Column, separator: str = ",") -> Column:
    """Split a delimited string into distinct, trimmed, lowercase, non-empty tags, keeping order."""
    tags = F.transform(
        F.split(text, rf"\Q{separator}\E"), lambda tag: F.lower(F.trim(tag))
    )
    return F.array_distinct(F.array_remove(tags, ""))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or null if none match."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
