"""Text rules of the word-count and favourite-colour jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colours a vote may name, after lower-casing.
ALLOWED_COLOURS = ["red", "blue", "green"]


def word_tokens(line: Column) -> Column:
    """Tokens of a line: lower-cased, split on single spaces (U+0020 only).

    Leading and inner empty tokens are kept and trailing ones dropped, so
    ``"a  b "`` gives ``["a", "", "b"]``; a non-empty line of only spaces gives no
    token and the empty line one empty token. Tabs, newlines and punctuation stay
    inside tokens. ``lower`` applies the Unicode default full case mapping.
    """
    lowered = F.lower(line)
    stripped = F.rtrim(lowered)  # trims U+0020 only
    return (
        F.when((F.length(lowered) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def vote_fields(line: Column) -> Column:
    """Fields of a lower-cased ``user,colour`` line, split on commas (trailing empties kept)."""
    return F.split(F.lower(line), ",")


def vote_reason(line: Column) -> Column:
    """Why a vote line is not a valid vote, or null when it is valid.

    Reasons in order: ``null_value``, ``no_comma``, ``missing_colour`` (fewer than
    two fields once trailing empty fields are dropped), ``colour_not_allowed``.
    Nothing is trimmed, so ``" red"`` and ``"red\\n"`` are not allowed colours.
    """
    fields = vote_fields(line)
    has_second_field = F.exists(F.slice(fields, 2, F.greatest(F.size(fields), F.lit(1))), lambda f: f != "")
    return (
        F.when(line.isNull(), "null_value")
        .when(~line.contains(","), "no_comma")
        .when(~has_second_field, "missing_colour")
        .when(~F.get(fields, 1).isin(ALLOWED_COLOURS), "colour_not_allowed")
    )


def vote_user(line: Column) -> Column:
    return F.get(vote_fields(line), 0)


def vote_colour(line: Column) -> Column:
    return F.get(vote_fields(line), 1)
