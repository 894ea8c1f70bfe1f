"""License notices in texts, found by ordered rules with DataFrame functions alone.

A text is first reduced to its words in lower case. Few texts hold one of the stems
that every rule needs; only for these are rules tried, and of the rules only those
whose keyword the text has. What rules find is resolved from left to right: a find
inside another one is dropped, and of two finds in the same place the rule with the
higher priority (the earlier one) stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.tables import read_table

# Every rule's pattern contains one of these.
STEMS = ("licen", "copyright", " reserved ", "gpl", " cc ", " cc0 ", "public domain")

# Phrases that are always reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licenses as (label, name as a pattern over words, versions).
FAMILIES = [
    ("agpl", "gnu affero general public|affero general public|agpl", "1 3"),
    ("lgpl", "gnu lesser general public|lesser general public|gnu library general public|library general public|lgpl", "2 2.1 3"),
    ("gfdl", "gnu free documentation|gfdl", "1.1 1.2 1.3"),
    ("gpl", "gnu general public|gnu gpl|gpl", "1 2 3"),
    ("apache", "apache software|apache", "1.0 1.1 2.0"),
    ("mpl", "mozilla public", "1.0 1.1 2.0"),
    ("epl", "eclipse public", "1.0 2.0"),
    ("eupl", "european union public", "1.0 1.1 1.2"),
    ("cddl", "common development and distribution", "1.0 1.1"),
    ("cpl", "common public", "1.0"),
    ("artistic", "artistic", "1.0 2.0"),
    ("afl", "academic free", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open software", "1.0 1.1 2.0 2.1 3.0"),
    ("ofl", "sil open font|open font", "1.0 1.1"),
    ("odbl", "open database|open data commons open database", "1.0"),
    ("odc-by", "open data commons attribution", "1.0"),
    ("lppl", "latex project public", "1.0 1.1 1.2 1.3"),
    ("zpl", "zope public", "1.1 2.0 2.1"),
    ("bsl", "boost software", "1.0"),
    ("busl", "business source", "1.1"),
    ("sspl", "server side public", "1"),
    ("psf", "python software foundation", "2"),
    ("php", "php", "3.0 3.01"),
    ("upl", "universal permissive", "1.0"),
    ("apsl", "apple public source", "1.0 1.1 1.2 2.0"),
    ("ms-pl", "microsoft public", ""),
    ("ms-rl", "microsoft reciprocal", ""),
    ("bsd-2-clause", "bsd 2 clause|simplified bsd|freebsd", ""),
    ("bsd-3-clause", "bsd 3 clause|new bsd|modified bsd|revised bsd", ""),
    ("bsd-4-clause", "bsd 4 clause|original bsd", ""),
    ("bsd", "bsd", ""),
    ("mit", "mit|expat|x11", ""),
    ("isc", "isc", ""),
    ("zlib", "zlib|zlib libpng", ""),
    ("ncsa", "university of illinois ncsa open source|ncsa", ""),
    ("postgresql", "postgresql", ""),
    ("openssl", "openssl", ""),
    ("vim", "vim", ""),
    ("w3c", "w3c software|w3c", ""),
    ("beerware", "beer ware|beerware", ""),
]
CREATIVE_COMMONS = {
    "by-nc-sa": "by nc sa|attribution non ?commercial share ?alike",
    "by-nc-nd": "by nc nd|attribution non ?commercial no ?deriv(?:ative)?s",
    "by-sa": "by sa|attribution share ?alike",
    "by-nc": "by nc|attribution non ?commercial",
    "by-nd": "by nd|attribution no ?deriv(?:ative)?s",
    "by": "by|attribution",
}
CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
NOTICES = [
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", 0.9),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain", 0.9),
    ("public-domain", "domain", "public domain", 0.5),
    ("unlicense", "unlicense", "(?:the )?unlicense", 0.8),
    ("proprietary", "copyright", "copyright (?:c )?(?:[0-9]{4} )+(?:[^ ]+ ){1,6}all rights reserved", 0.8),
    ("copyright", "copyright", "copyright (?:c )?[0-9]{4}", 0.5),
    ("some-reserved", "reserved", "some rights reserved", 0.6),
    ("mit", "copyright", "the above copyright notice and this permission notice shall be included", 1.0),
    ("bsd", "copyright", "redistributions of source code must retain the above copyright notice", 1.0),
    ("isc", "copyright", "provided that the above copyright notice and this permission notice appear in all copies", 1.0),
]


def license_rules() -> list[tuple[str, str, str, float]]:
    """All rules by falling priority: (label, keyword, pattern over words, score)."""
    exact, named, loose = [], [], []
    for label, name, versions in FAMILIES:
        word = r"licen[sc]e"
        for v in versions.split():
            number = v.replace(".", " ").removesuffix(" 0") + "(?: 0)?"
            full = f"{label}-{v}"
            for keyword in ("license", "licence"):
                exact.append((full, keyword, f"(?:{name}) {word} (?:version |v ?)?{number}", 1.0))
                exact.append((full, keyword, f"version {number} of the (?:{name}) {word}", 1.0))
                exact.append((full, keyword, f"spdx {word} identifier {label.replace('-', ' ')} {number}(?: only| or later)?", 1.0))
            if "gpl" in label:
                exact.append((full, label, f"{label} (?:version |v ?)?{number}", 0.9))
                exact.append((full, f"{label}v{v[0]}", f"{label}v{number}", 0.9))
        for keyword in ("license", "licence"):
            named.append((label, keyword, f"(?:{name}) {word}", 0.8))
        named.append((label, "licensed", f"licensed under (?:the |an? )?(?:terms of the )?(?:{name})", 0.8))
        if "gpl" in label:
            loose.append((label, label, label, 0.6))
    for part, name in CREATIVE_COMMONS.items():
        for v in CC_VERSIONS.split():
            exact.append((f"cc-{part}-{v}", "cc", f"cc (?:{name}) {v.replace('.', ' ')}", 1.0))
            exact.append((f"cc-{part}-{v}", "license", f"creative commons (?:{name}) {v.replace('.', ' ')}(?: [^ ]+)? license", 1.0))
        named.append((f"cc-{part}", "cc", f"cc (?:{name})", 0.8))
        named.append((f"cc-{part}", "license", f"creative commons (?:{name}) license", 0.8))
    return exact + named + loose + NOTICES


_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _places(words: str, pattern: str) -> str:
    """SQL: where ``pattern`` (SQL) matches in ``words``, in words from 0. Matches are
    marked in the text, which is then read word by word."""
    marked = f"split(regexp_replace({words}, concat('(?<= )(', {pattern}, ')(?= )'), '\\u0001$1\\u0002'), ' ')"
    at = "filter(transform({0}, (w, i) -> if({1}(w, '{2}'), i - 1, null)), i -> i is not null)"
    starts, stops = at.format("marks", "startswith", "\\u0001"), at.format("marks", "endswith", "\\u0002")
    zipped = f"zip_with({starts}, {stops}, (a, b) -> named_struct('start', a, 'stop', b))"
    return f"transform(array({marked}), marks -> {zipped})[0]"


def license_notices(docs: DataFrame) -> DataFrame:
    """Find license notices in ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, n_words, ``phrases`` (label and place of each
    of ``PHRASES``), ``labels`` (sorted and distinct, of phrases and rules) and score (how
    specific the best rule is, from 0 to 1; 0.5 for phrases alone).

    Words are runs of ASCII letters, digits and other characters from U+0080 on. Null and
    empty texts have none. Repeated rows get equal answers. An empty table gives an empty
    result; other columns are ignored.
    """
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    words = F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), _SEPARATORS, " ")
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))
    read = read.withColumn("n_words", (F.length("words") - F.length(F.replace("words", F.lit(" "))) - 1).cast("long"))
    hinted = F.lit(False)
    for stem in STEMS:
        hinted = hinted | F.col("words").contains(stem)

    def rows(rules) -> Column:
        return F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("label", "keyword", "pattern", "score"), r)]) for r in rules])

    phrases = F.filter(
        rows([(label, "", phrase, 0.5) for phrase, label in PHRASES.items()]),
        lambda r: F.contains(F.col("words"), F.concat(F.lit(" "), r["pattern"], F.lit(" "))),
    )
    rules = license_rules()
    keywords = sorted({r[1] for r in rules})
    present = F.array_intersect(F.split("words", " "), F.array(*map(F.lit, keywords)))
    read = read.withColumns({"phrase_rules": F.when(hinted, phrases), "present": F.when(hinted, present)})
    tried = F.filter(
        rows(rules),
        lambda r: F.array_contains(F.col("present"), r["keyword"])
        & F.rlike(F.col("words"), F.concat(F.lit(" (?:"), r["pattern"], F.lit(") "))),
    )
    read = read.withColumn("rules", F.when(F.size("present") > 0, tried))
    finds = (
        "flatten(transform({0}, (r, k) -> transform(" + _places("words", "r.pattern") + ", p -> "
        "named_struct('start', p.start, 'back', -p.stop, 'rank', k, 'stop', p.stop, 'label', r.label, 'score', r.score))))"
    )
    read = read.select(
        "doc_id",
        "n_words",
        F.expr(f"coalesce({finds.format('phrase_rules')}, array())").alias("phrases"),
        F.expr(f"array_sort({finds.format('rules')})").alias("finds"),
    )
    outermost = """aggregate(finds, named_struct('stop', -1, 'labels', cast(array() as array<string>), 'score', 0.0D),
        (done, f) -> if(f.stop <= done.stop, done, named_struct('stop', f.stop,
            'labels', array_union(done.labels, array(f.label)), 'score', greatest(done.score, f.score))))"""
    read = read.withColumn("kept", F.expr(outermost))
    labels = "array_sort(array_union(array_distinct(phrases.label), coalesce(kept.labels, array())))"
    score = "greatest(coalesce(kept.score, 0.0D), if(size(phrases) > 0, 0.5D, 0.0D))"
    return read.select("doc_id", "n_words", "phrases", F.expr(labels).alias("labels"), F.expr(score).alias("score"))


def run_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices per document of the folder's ``documents``."""
    return license_notices(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "cast(size(phrases) as long) n_base",
        "cast(array_min(phrases.start) as long) first_word",
        "cast(array_max(phrases.start) as long) last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') base_labels",
        "array_join(labels, ',') labels",
        "score",
    )
