"""Procedure-name normaliser learned from the price data.

The same procedure reaches the fact table under several spellings: mixed or upper case,
words in another order, abbreviations. The normaliser learns from the data itself:

* **Abbreviations.** Two names of one billing code that differ in a single word, where one
  word holds the characters of the other in order and starts alike, suggest that the short
  one stands for the long one. It is taken as an abbreviation if most codes with the short
  word say so; 'with' doesn't stand for 'without', because it has names of its own.
* **Terms.** A name is reduced to the set of its words in lower case, abbreviations written
  out. Names with the same set are one term.
* **Standard names.** A term takes its most frequent spelling, preferably one without
  abbreviations that isn't all upper case. A row without a name takes that of its code's
  most frequent term.

All learning steps work on distinct names, counted once. Applying the result is a join of
the fact table with the names, which adaptive execution broadcasts when they are measured
small and splits when one is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.functions import strip_ws
from tallyrate.plans.common import current
from tallyrate.tables import PRICE_FACTS, read_table, staged

CODE = ["billing_code_type", "billing_code"]
# Share of the codes with a short word in which it must stand for the same long one.
MIN_AGREEMENT = 0.5


def name_words(name: Column) -> Column:
    """The distinct words of a name in lower case and in order; 'w/o' is one word."""
    found = F.regexp_extract_all(F.lower(name), F.lit(r"([\p{L}\p{N}]+(?:/[\p{L}\p{N}]+)*)"), 1)
    return F.array_sort(F.array_distinct(found))


def counted_names(facts: DataFrame) -> DataFrame:
    """Every distinct name of each code, with its words and how many rows have it."""
    form = strip_ws(F.col("name")).alias("form")
    names = facts.select(*CODE, form).where("form != ''").groupBy(*CODE, "form").agg(F.count("*").alias("n"))
    return names.withColumn("words", name_words(F.col("form")))


def learn_abbreviations(names: DataFrame, min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """short, long: each abbreviation in ``names`` (:func:`counted_names`) and its word."""
    sets = names.select(*CODE, "words").distinct()
    single = sets.select(*CODE, F.explode("words").alias("word"), F.col("words").alias("all"))
    rest = single.select(*CODE, "word", F.array_remove("all", F.col("word")).alias("rest"))
    long = rest.withColumnRenamed("word", "long")
    in_order = F.array_join(F.split(F.replace("word", F.lit("/"), F.lit("")), ""), ".*")
    alike = (F.length("word") < F.length("long")) & (F.substring("word", 1, 1) == F.substring("long", 1, 1))
    pairs = rest.join(long, [*CODE, "rest"]).where(alike).where(F.regexp_like("long", in_order) & ~F.col("word").rlike("[0-9]"))
    agreeing = pairs.groupBy("word", "long").agg(F.count_distinct(*CODE).alias("agreeing"))
    held = single.groupBy("word").agg(F.count_distinct(*CODE).alias("codes"))
    best = agreeing.groupBy("word").agg(F.max(F.struct("agreeing", "long")).alias("best")).join(held, "word")
    chosen = best.where(F.col("best.agreeing") >= min_agreement * F.col("codes"))
    return chosen.select(F.col("word").alias("short"), F.col("best.long").alias("long"))


def learn_vocabulary(names: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """One row per distinct name in ``names``: form, its term ``key`` and the term's
    standard name ``canonical``. The choice doesn't depend on the order of rows."""
    forms = names.groupBy("form", "words").agg(F.sum("n").alias("n"))
    # An abbreviation of an abbreviation is rare; one step is written out.
    words = forms.select("form", F.explode("words").alias("short")).join(abbreviations, "short", "left")
    keys = words.groupBy("form").agg(
        F.array_join(F.array_sort(F.collect_set(F.coalesce("long", "short"))), " ").alias("key"),
        F.every(F.col("long").isNull()).alias("whole"),
    )
    spelled = forms.select("form", "n").join(keys, "form")
    mixed = F.col("form") != F.upper("form")
    rank = F.struct(F.col("whole"), mixed.alias("mixed"), F.col("n"), (-F.length("form")).alias("short"), F.col("form"))
    terms = spelled.groupBy("key").agg(F.max(rank).alias("best")).select("key", F.col("best.form").alias("canonical"))
    return spelled.select("form", "key").join(terms, "key")


def code_standard_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each billing code's most frequent term, as its standard name."""
    terms = names.join(vocabulary, "form").groupBy(*CODE, "canonical").agg(F.sum("n").alias("n"))
    best = F.max(F.struct("n", (-F.length("canonical")).alias("short"), "canonical"))
    return terms.groupBy(*CODE).agg(best.alias("best")).select(*CODE, F.col("best.canonical").alias("code_name"))


def normalize_names(facts: DataFrame, vocabulary: DataFrame, code_names: DataFrame) -> DataFrame:
    """The fact rows with ``normalized_name`` filled: by name, else by billing code."""
    keyed = facts.withColumn("__form", strip_ws(F.col("name")))
    joined = keyed.join(vocabulary.select(F.col("form").alias("__form"), "canonical"), "__form", "left")
    joined = joined.join(code_names, CODE, "left")
    filled = F.when(F.coalesce("__form", F.lit("")) == "", F.col("code_name")).otherwise(F.col("canonical"))
    return joined.withColumn("normalized_name", filled).select(*facts.columns)


def procedure_name_normaliser(facts: DataFrame) -> DataFrame:
    """Every price row with a normalised procedure name. Abbreviations and standard names
    are learned from all rows, names of codes from the current ones."""
    names = staged(counted_names(facts), "names")
    vocabulary = staged(learn_vocabulary(names, learn_abbreviations(names)), "vocabulary")
    return normalize_names(facts, vocabulary, code_standard_names(counted_names(current(facts)), vocabulary))


def run_procedure_name_normaliser(spark: SparkSession, folder: str) -> DataFrame:
    return procedure_name_normaliser(read_table(spark, folder, PRICE_FACTS))
