"""starlane: a retail sales-and-stock warehouse built as Spark DataFrame jobs.

Raw feeds land as files; the jobs in this package carry them through bronze
(stored as received, loaded first in full and then incrementally), silver
(denormalised sales and periodic stock snapshots) and gold (surrogate-keyed
dimensions, a calendar and two facts), plus the reports, validations,
table-history and file-layout jobs a data team runs around such a warehouse.

Sub-packages:

* ``sources``   - declared feed schemas, CSV feeds, Parquet table storage.
* ``functions`` - column expressions (net amount, date keys, business dates...).
* ``operators`` - reusable DataFrame operators (latest versions, merges,
                  dense surrogate keys, history, layout, validation).
* ``plans``     - the retail jobs composed from the operators.
* ``streaming`` - Structured Streaming forms of the bronze loads and monitors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
