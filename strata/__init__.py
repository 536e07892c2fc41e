"""Layered batch analytics on Spark for a paginated brewery directory.

Raw JSON lines land as dated bronze snapshots, are refined into silver tables
partitioned by state, summarised into gold counts per state and brewery type,
and every layer is checked by declarative quality rules whose results are
ordinary DataFrames.

Subpackages:

* ``functions`` -- column expressions: JSON record fields, run-date keys,
  JSON type inference.
* ``sources`` -- readers and writers: bronze lines, the fetch log, the object
  listing, JSON Lines snapshots and dated partitioned tables.
* ``operators`` -- reusable DataFrame operators: filters, counts, duplicate
  keys, quality rules and metrics.
* ``plans`` -- the pipeline stages and the jobs built from them.
* ``streaming`` -- the same layers maintained from streams.
"""

__version__ = "0.1.0"
