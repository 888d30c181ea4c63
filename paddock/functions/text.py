"""Text cleaning expressions: trimming, null tokens, names and value standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the source files use for a missing value.
NULL_TOKENS = ("\\N", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim spaces; the null token ``\\N`` and empty text become null."""
    return F.nullif(F.nullif(F.trim(_col(c)), F.lit(NULL_TOKENS[1])), F.lit(NULL_TOKENS[0]))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space and last name after cleaning; null if either part is null."""
    return F.concat(clean_text(first), F.lit(" "), clean_text(last))


def map_values(c: Column | str, mapping: dict[str, str], default: str | None = None) -> Column:
    """Exact lookup in a fixed mapping held as a literal map (stays inside generated code).

    Values without an entry, and nulls, give ``default``.
    """
    looked_up = F.try_element_at(map_literal(mapping), _col(c))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def map_literal(mapping: dict[str, str]) -> Column:
    """A constant string map, built as one literal expression."""
    if not mapping:
        return F.create_map()
    return F.expr("map(" + ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in mapping.items()) + ")")


def standardize_values(c: Column | str, aliases: dict[str, str]) -> Column:
    """Replace known alternative spellings; other values pass through unchanged."""
    return F.coalesce(map_values(c, aliases), _col(c))


def fill_default(c: Column | str, default: str) -> Column:
    return F.coalesce(_col(c), F.lit(default))
