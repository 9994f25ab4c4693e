"""tessera: ingest and de-identify patient intake messages on Spark.

The package turns raw topic messages (JSON bodies naming a person, a birth
date and a favourite colour) into typed records, gives every person one
persistent patient ID keyed on the exact (name, date of birth) pair, and keeps
an identity registry, a full audit store, a quarantine of rejected messages and
a pseudonymised public table.  Every step is a DataFrame transformation, so the
same operators run in batch jobs, in backfills and inside Structured Streaming
micro-batches.

Importing the package starts no Spark session.
"""

__version__ = "0.1.0"
