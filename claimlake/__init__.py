"""claimlake: Spark jobs that turn raw insurance-claim event feeds into clean tables.

The package is organised the way a data team would maintain it:

* ``sources``   - readers for broker envelopes, lookup snapshots and stored tables.
* ``functions`` - Column-level helpers (JSON, text, ids, URLs, secrets, errors).
* ``operators`` - DataFrame -> DataFrame transformations, one module per domain.
* ``plans``     - named jobs ``(spark, folder) -> DataFrame`` that read the input
                  tables and compose operators.
* ``streaming`` - Structured Streaming variants of the ingest jobs.
"""

__all__ = ["session"]
