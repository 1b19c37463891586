"""price_ledger: landed web responses to versioned exchange-rate and price tables.

The library is a set of DataFrame -> DataFrame jobs:

* ``sources``   read landed responses and stored tables under declared schemas,
                write and read per-city CSV snapshots and versioned tables;
* ``functions`` column expressions (numbers, dates, class tokens) and the
                HTML tree builder used inside one Arrow pass;
* ``operators`` extraction, validation, rate-history and snapshot-sync jobs;
* ``plans``     end-to-end daily jobs and the named queries over a folder of tables;
* ``streaming`` incremental loads driven by Structured Streaming.
"""

__all__ = ["schemas"]
