"""Weighted agreement of short texts by their words.

Texts are sets of words, and rare words weigh more. Two texts score the weight of their
words that agree with one of the other text, as a share of the weight of all their words.
Only texts with words in common meet: they are joined through an inverted index, not
paired with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_set(text: Column) -> Column:
    """Runs of letters or digits in lower case, each once."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1))


def rarity(total: Column, holders: Column) -> Column:
    """Weight of a word that ``holders`` of ``total`` texts have; 1 if none has it."""
    return F.when(holders > 0, F.log(1 + total / holders)).otherwise(F.lit(1.0))


def agreement(asked: DataFrame, known: DataFrame, agreeing: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Score of each pair of texts with agreeing words: ``keys``, asked_id, known_id, score.

    ``asked`` and ``known`` list texts with the words they hold: an id (asked_id or
    known_id), ``words`` (arrays of word and weight) and ``keys``, which must be equal for
    two texts to be compared. ``agreeing`` pairs the words (``keys``, asked_word,
    known_word) that count as the same. Scores are rounded to 6 decimals."""

    def exploded(texts: DataFrame, side: str) -> DataFrame:
        whole = F.aggregate("words", F.lit(0.0), lambda total, w: total + w["weight"])
        rows = texts.select(*keys, f"{side}_id", whole.alias(f"{side}_weight"), F.explode("words").alias("w"))
        return rows.select(*keys, f"{side}_id", f"{side}_weight", F.col("w.word").alias(f"{side}_word"), F.col("w").alias(side))

    met = (
        exploded(asked, "asked")
        .join(agreeing, [*keys, "asked_word"])
        .join(exploded(known, "known"), [*keys, "known_word"])
        .groupBy(*keys, "asked_id", "known_id", "asked_weight", "known_weight")
        .agg(F.sort_array(F.collect_set("asked")).alias("a"), F.sort_array(F.collect_set("known")).alias("k"))
    )
    shared = F.aggregate(F.concat("a", "k"), F.lit(0.0), lambda total, w: total + w["weight"])
    score = F.round(shared / (F.col("asked_weight") + F.col("known_weight")), 6)
    return met.select(*keys, "asked_id", "known_id", score.alias("score"))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one character inserted, deleted, replaced or swapped with the next makes
    two different words equal."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b,
    )
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped)


def deletions(word: Column) -> Column:
    """A word and what is left of it without any one character. Words that are
    :func:`one_edit_apart` have one of these in common."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)),
    )
    return F.array_distinct(F.concat(F.array(word), shorter))
