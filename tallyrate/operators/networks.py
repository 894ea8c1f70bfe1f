"""Health-system network labels derived from reporting entity names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default ordered rules: (network label, lower-case name substrings).
DEFAULT_NETWORKS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Ridgeway Health", ("ridgeway",)),
    ("Bayfield Health System", ("bayfield",)),
    ("Cedar Point Health", ("cedar point",)),
    ("Larkmoor Medical Group", ("larkmoor",)),
)

OTHER = "Other"

NetworkRules = Sequence[tuple[str, Sequence[str]]]


def network_of(name: Column | str, rules: NetworkRules = DEFAULT_NETWORKS) -> Column:
    """Label of the first rule with a substring contained in the name
    (case-insensitive), else 'Other'. A plain CASE expression: it runs in
    generated code on each executor, with no join and no shuffle."""
    lowered = F.lower(F.col(name) if isinstance(name, str) else name)
    expr = None
    for label, fragments in rules:
        cond = None
        for frag in fragments:
            test = lowered.contains(frag.lower())
            cond = test if cond is None else (cond | test)
        if cond is None:
            continue
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(OTHER) if expr is None else expr.otherwise(F.lit(OTHER))
