"""tablefuse: Spark jobs that clean, enrich, correct and rank vehicle-theft reports.

Agencies deliver monthly top-N theft lists as CSV exports.  The jobs in this
package resolve redelivered files, parse the untidy counts, attach a brand and
country of origin by substring match against a lookup, overlay a corrections
sheet with an update-only keyed merge, and report totals, ranks and shares.

Layout:

* ``functions``  column expressions (parsing and normalising raw text)
* ``sources``    table schemas, readers and writers (Parquet, CSV, ORC tables)
* ``operators``  schema-agnostic DataFrame operators (substring join, keyed
                 merge, top-k, shares, connected components, ...)
* ``plans``      the vehicle-theft jobs built from those operators
* ``streaming``  Structured Streaming versions of the ingest and totals jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
