"""Settings shared by the operators: key columns, limits and reject reasons."""

from __future__ import annotations

from dataclasses import dataclass

# The identity of a person: exact name and date of birth.
IDENTITY = ("name", "dob")

# Longest colour text the public table stores, in Unicode code points.
DEFAULT_COLOR_LIMIT = 15

# Key used for repeatable (keyed) patient IDs in tests and replays.
TEST_ID_KEY = "fixture-key"

# Record IDs combine the topic offset and partition: offset * 65536 + partition.
PARTITION_BITS = 16


@dataclass(frozen=True)
class IngestConfig:
    """How the ingest job validates records and mints IDs.

    color_limit: longest accepted colour, in code points.
    id_mode: "random" mints version-4 UUIDs (the default); "keyed" mints
        HMAC-SHA256 IDs under ``id_key`` so that runs can be compared.
    id_key: secret for keyed IDs.  It appears in query plans, so production use
        should redact it with ``spark.sql.redaction.string.regex``.
    first_wins_public: keep each patient's first colour instead of the latest.
    log_samples: log this many public rows (ID and colour only, never names
        or birth dates) per batch; 0, the default, logs counts only.
    consolidate_every: after every this many batches the registry store, which
        every batch reads, is rewritten into one base so its reads stop growing
        with the number of batches; None turns this off.
    publish_every: a stored public table is merged after every this many batches.
    tolerated_sinks: stores that may fail without stopping the stream.  Only
        "public" can be named, because the audit store holds all it needs.
    """

    color_limit: int = DEFAULT_COLOR_LIMIT
    id_mode: str = "random"
    id_key: str | None = None
    first_wins_public: bool = False
    consolidate_every: int | None = 500
    log_samples: int = 0
    publish_every: int = 1
    tolerated_sinks: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.id_mode not in ("random", "keyed"):
            raise ValueError(f"id_mode must be 'random' or 'keyed', not {self.id_mode!r}")
        if self.id_mode == "keyed" and not self.id_key:
            raise ValueError("keyed IDs need an id_key")
        if set(self.tolerated_sinks) - {"public"}:
            raise ValueError("only the public store may fail without stopping the stream")
        if self.publish_every < 1:
            raise ValueError("publish_every must be at least 1")
