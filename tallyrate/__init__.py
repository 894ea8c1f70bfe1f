"""tallyrate: hospital price-transparency analytics on Spark.

The library reads published charge files and payer in-network files as Spark
DataFrames, normalises codes, rates, plans and providers into one price fact
table, keeps that table current across repeated ingests, and answers pricing
questions through plain DataFrame functions.

Subpackages:

- ``functions``: column expressions (rounding, title case, CSV fields, dates, rates).
- ``operators``: reusable relational building blocks (exact medians, network labels).
- ``sources``: parsers for landed standard-charge, in-network and table-of-contents files.
- ``plans``: the named pricing, comparison, ingest and maintenance jobs.
- ``streaming``: incremental ingest of files as they land.
"""

from tallyrate.session import build_session, checkpoint_dir
from tallyrate.tables import read_table

__all__ = ["build_session", "checkpoint_dir", "read_table"]
