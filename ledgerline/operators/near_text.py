"""Texts that differ by at most two characters, found by the shortened forms that they share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
#: Shortened forms are made of this many characters from the start, so a long text has at most 301 of them.
FORM_LENGTH = 24


def fold_ascii_case(text: Column) -> Column:
    """Write a to z as A to Z and leave every other character alone."""
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _without_one(text: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(text))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(FORM_LENGTH))))


def shortened_forms(text: Column) -> Column:
    """The start of a text with none, one or two characters left out, in every way.

    Two texts within two edits share a form: each edit takes at most one character from either.
    """
    start = F.substring(text, F.lit(1), F.lit(FORM_LENGTH))
    once = F.array_distinct(_without_one(start))
    return F.array_distinct(F.concat(F.array(start), once, F.flatten(F.transform(once, _without_one))))


def nearest_texts(asked: DataFrame, known: DataFrame, within: Sequence[str], text: str) -> DataFrame:
    """For each asked text the nearest known one that has the same ``within`` columns and is at most two edits away.

    An edit inserts, deletes or replaces one character; letters a to z count as A to Z. Of several texts at the least
    distance the smallest by code points is chosen. Returns ``within``, ``text``, ``suggested`` and ``distance``; repeated
    rows count once, and null texts or ``within`` values have no match.

    Texts meet only where they share a shortened form, so a group with very many texts is spread over many keys and its
    pairs are never all compared. Only texts of over 24 characters with nearly the same start are compared without being near.
    """
    def forms(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(*within, F.col(text).alias(name)).na.drop().distinct()
        return distinct.select("*", F.explode(shortened_forms(fold_ascii_case(F.col(name)))).alias("form")).select(
            *within, name, F.xxhash64(*within, "form").alias("form"))

    distance = F.levenshtein(fold_ascii_case(F.col(text)), fold_ascii_case(F.col("suggested")), MOST_EDITS)
    pairs = forms(asked, text).join(forms(known, "suggested"), [*within, "form"]).withColumn("distance", distance)
    best = pairs.where(F.col("distance") >= 0).groupBy(*within, text).agg(F.min(F.struct("distance", "suggested")).alias("best"))
    return best.select(*within, text, "best.suggested", "best.distance")
