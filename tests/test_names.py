"""Name normaliser on made-up names, and on names of the test tables that are misspelled
on purpose after learning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyrate.plans.names import counted_names, learn_abbreviations, learn_vocabulary, procedure_name_normaliser
from tallyrate.tables import read_table

from .conftest import data_dir

SHORT = {"left": "lt", "bilateral": "bilat", "without": "w/o", "contrast": "contr", "replacement": "repl", "anesthesia": "anesth"}


def table(spark, rows):
    facts = spark.createDataFrame(rows, "billing_code_type string, billing_code string, name string")
    return facts.select("*", F.lit(True).alias("is_current"), F.lit(None).cast("string").alias("normalized_name"))


def test_made_up_spellings(spark):
    rows = [("1", "Knee repair"), ("1", " KNEE REPAIR "), ("1", "repair, knee"), ("1", "Knee repair"), ("1", None), ("2", "MRI"), ("3", None), ("1", " ")]
    rows += [("4", "Brain MRI with contrast"), ("5", "Brain MRI without contrast"), ("5", "Brain MRI w/o contrast"), ("5", "Brain MRI with contrast"), ("6", "Hip exam with anesthesia"), ("7", "Hip exam w/o anesthesia"), ("8", "Blood panel, level 5"), ("9", "Blood panel, level 55")]
    got = procedure_name_normaliser(table(spark, [("CPT", *r) for r in rows]))
    names = {(r.billing_code, r.name): r.normalized_name for r in got.collect()}
    assert got.count() == len(rows)
    assert {names["1", n] for n in (" KNEE REPAIR ", "repair, knee", None, " ")} == {"Knee repair"}
    assert names["5", "Brain MRI w/o contrast"] == "Brain MRI without contrast" and names["5", "Brain MRI with contrast"] == "Brain MRI with contrast"
    assert names["2", "MRI"] == "MRI" and names["3", None] is None and names["9", "Blood panel, level 55"] == "Blood panel, level 55"


def test_held_out_names(spark):
    """Half of the codes show each abbreviation beside the full name; the other half only
    use it."""
    facts = read_table(spark, data_dir("sf0.01"), "price_facts").where("name is not null")
    plain = facts.select("billing_code_type", "billing_code", F.trim("name").alias("name")).where("name != upper(name)").distinct()
    rows, asked = [], []
    for k, r in enumerate(plain.orderBy("billing_code", "name").collect()):
        words = r.name.lower().replace(",", "").split()
        short = next((w for w in words if w in SHORT), None)
        rows.append((r.billing_code_type, r.billing_code, r.name))
        if short:
            changed = " ".join(SHORT[w] if w == short else w for w in reversed(words))
            if k % 4:
                rows.append((r.billing_code_type, r.billing_code, changed))
            else:
                asked.append((changed, r.name))
                rows.append((r.billing_code_type, "new" + r.billing_code, changed))
    names = counted_names(table(spark, rows))
    found = {r.form: r.canonical for r in learn_vocabulary(names, learn_abbreviations(names)).collect()}
    right = [found[changed] == found[name] for changed, name in asked]
    assert len(right) > 50 and sum(right) / len(right) >= 0.95
