"""Finding what free text refers to: billing codes for procedure terms, and registry
hospitals for the entity names in price files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.functions import fold_name
from tallyrate.operators.matching import agreement, deletions, one_edit_apart, rarity, word_set
from tallyrate.tables import CODE_CANDIDATES, HOSPITAL_REGISTRY, PRICE_FACTS, read_table, staged

CODES_PER_TERM = 5
# Shortest words that are looked up misspelt.
MISSPELT_CHARS = 5
# Score from which on a hospital is the one meant, and its lead over all others.
MIN_SCORE, MIN_LEAD = 0.85, 0.05


def _weighted(texts: DataFrame, keys: list[str], weights: DataFrame) -> DataFrame:
    """``texts`` (keys, word) with all their words and weights in one array."""
    joined = texts.join(weights, "word", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    return joined.groupBy(*keys).agg(F.sort_array(F.collect_set(F.struct("word", "weight"))).alias("words"))


def term_code_search(terms: DataFrame, facts: DataFrame, top: int = CODES_PER_TERM) -> DataFrame:
    """The ``top`` billing codes of ``facts`` that each of ``terms`` (term) means.

    A code is known by all procedure names it has, and its best name counts. Terms and
    names are compared by :func:`agreement`, where words weigh by how few codes have them.
    A word that no name has stands for those one edit apart. A term that is itself a
    billing code means that code alone.

    The fact table is read once, for its distinct names. These are few however many rows it
    has, and all further steps work on them and their words."""
    code = ["billing_code_type", "billing_code"]
    names = staged(facts.select(*code, F.lower("name").alias("name")).distinct(), "names")
    codes = names.select(code).distinct()
    words = names.select("name").distinct().withColumn("word", F.explode(word_set(F.col("name"))))
    holders = names.join(words, "name").groupBy("word").agg(F.count_distinct(*code).alias("n"))
    total = codes.agg(F.count("*")).scalar()
    weights = staged(holders.select("word", rarity(total, F.col("n")).alias("weight")), "words")

    asked = staged(terms.select(fold_name("term").alias("term")).where("term is not null").distinct(), "terms")
    asked_words = asked.withColumn("word", F.explode(word_set(F.col("term"))))
    wanted = asked_words.select("word").distinct()
    same = wanted.join(weights, "word", "left_semi").select(F.col("word").alias("asked_word"), F.col("word").alias("known_word"))
    long = F.length("word") >= MISSPELT_CHARS
    unknown = wanted.join(weights, "word", "left_anti").where(long)
    unknown = unknown.select(F.col("word").alias("asked_word"), F.explode(deletions(F.col("word"))).alias("rest"))
    known = weights.where(long).select(F.col("word").alias("known_word"), F.explode(deletions(F.col("word"))).alias("rest"))
    near = unknown.join(known, "rest").select("asked_word", "known_word").distinct()
    near = near.where(one_edit_apart(F.col("asked_word"), F.col("known_word")))
    agreeing = staged(same.union(near), "agreeing-words")

    scores = agreement(
        _weighted(asked_words, ["term"], weights).withColumnRenamed("term", "asked_id"),
        _weighted(words, ["name"], weights).withColumnRenamed("name", "known_id"),
        agreeing,
    )
    exact = asked.join(codes, F.lower("billing_code") == F.col("term")).select("term", *code, F.lit(1.0).alias("score"))
    found = scores.where("score > 0").select(F.col("asked_id").alias("term"), F.col("known_id").alias("name"), "score")
    found = found.join(exact.select("term"), "term", "left_anti").join(names, "name")
    found = found.groupBy("term", *code).agg(F.max("score").alias("score")).unionByName(exact)
    order = Window.partitionBy("term").orderBy(F.desc("score"), *code)
    ranked = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return ranked.select("term", "position", *code, "score")


def entity_registry_match(
    facts: DataFrame, registry: DataFrame, min_score: float = MIN_SCORE, min_lead: float = MIN_LEAD
) -> DataFrame:
    """The registry hospital behind each entity name and state of ``facts``, or none.

    Names are compared by :func:`agreement` with the hospitals of the same state, where
    words weigh by how few hospitals have them. An entity's word that no hospital has may
    abbreviate one: it starts with the same character, and all its characters occur there
    in order. The best hospital is the one meant if it scores at least ``min_score`` and
    leads all others by ``min_lead``."""
    entity = ["reporting_entity_name", "state_code"]
    entities = staged(facts.select(entity).distinct(), "entities")
    split = lambda df, name: df.withColumn("word", F.explode(word_set(F.col(name))))
    hospital_words = split(registry.select("hospital_id", "name", "state_code"), "name")
    total = registry.agg(F.count("*")).scalar()
    holders = hospital_words.groupBy("word").agg(F.count_distinct("hospital_id").alias("n"))
    weights = staged(holders.select("word", rarity(total, F.col("n")).alias("weight")), "words")
    entity_words = split(entities, entity[0])

    by_state = hospital_words.select("state_code", F.col("word").alias("known_word")).distinct()
    wanted = entity_words.select("state_code", F.col("word").alias("asked_word")).distinct()
    same = by_state.select("state_code", F.col("known_word").alias("asked_word"), "known_word")
    short = wanted.join(weights.select(F.col("word").alias("asked_word")), "asked_word", "left_anti")
    first = F.substring("asked_word", 1, 1) == F.substring("known_word", 1, 1)
    in_order = F.regexp_like("known_word", F.array_join(F.split("asked_word", ""), ".*"))
    pairs = short.join(by_state.withColumnRenamed("state_code", "of_state"), (F.col("state_code") == F.col("of_state")) & first)
    abbreviated = pairs.where(in_order).select("state_code", "asked_word", "known_word")

    scores = agreement(
        _weighted(entity_words, entity, weights).withColumnRenamed(entity[0], "asked_id"),
        _weighted(hospital_words, ["hospital_id", "state_code"], weights).withColumnRenamed("hospital_id", "known_id"),
        same.union(abbreviated),
        ["state_code"],
    )
    best = scores.groupBy("state_code", F.col("asked_id").alias(entity[0])).agg(
        F.max(F.struct("score", F.col("known_id").alias("hospital_id"))).alias("first"),
        F.slice(F.sort_array(F.collect_list("score"), asc=False), 2, 1).alias("second"),
    )
    # Scores have six decimals, and so has their difference.
    lead = F.round(F.col("first.score") - F.coalesce(F.try_element_at("second", F.lit(1)), F.lit(0.0)), 6)
    meant = best.where((F.col("first.score") >= min_score) & (lead >= min_lead)).select(*entity, "first.*")
    meant = meant.join(registry.select("hospital_id", "network"), "hospital_id")
    return entities.join(meant, entity, "left").select(*entity, "hospital_id", "network", "score")


def run_term_code_search(spark: SparkSession, folder: str) -> DataFrame:
    return term_code_search(read_table(spark, folder, CODE_CANDIDATES), read_table(spark, folder, PRICE_FACTS))


def run_entity_registry_match(spark: SparkSession, folder: str) -> DataFrame:
    return entity_registry_match(read_table(spark, folder, PRICE_FACTS), read_table(spark, folder, HOSPITAL_REGISTRY))
