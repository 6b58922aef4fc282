"""Settings of the archive, as one frozen dataclass.

Key fields, the key delimiter and the window length are fixed for the life of
a streaming checkpoint. Folder, slot length and routes may change between
settings versions (see :mod:`eventarc.operators.routing`).
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    # Member names of the client, app and event name, in group key order.
    key_fields: tuple[str, ...] = ("u1", "a2", "event_name")
    key_delimiter: str = "_"
    # Member of a stored line that holds its event time in epoch milliseconds.
    time_field: str = "t"
    window_seconds: int = 30
    grace_seconds: int = 3
    slot_seconds: int = 300
    folder: str | None = None  # None: sdk_folder of the latest settings version
    writer_tag: str = "w0"
    window_delimiter: str = "@"
    default_client: str = "default"
    # Bucket of clients without a route when the map has no default entry.
    unrouted_bucket: str = "clientless"
    # Hold-back cap of the stream; also the default chunk limit.
    max_batch_bytes: int = 1_000_000
    # Offsets per block when computing per-partition stream time; bounds the
    # rows one task sorts however large a topic partition grows.
    clock_block_offsets: int = 1 << 20
    # Input admitted per micro-batch of a file stream (whole files, so one
    # large file may exceed it); bounds what one partition's clock task holds
    # in a micro-batch, since the clock sees a partition's rows together.
    stream_max_bytes_per_trigger: int = 1 << 30
    # Largest routing or settings table that is broadcast to every task.
    max_broadcast_rows: int = 100_000
    # Folder under which jobs keep their outputs; None: <spark.checkpoint.dir>/eventarc.
    work_root: str | None = None

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    def check(self) -> None:
        if self.slot_seconds % self.window_seconds:
            raise ValueError("slot_seconds must be a whole multiple of window_seconds")
        if not self.key_fields:
            raise ValueError("at least one key field is required")


DEFAULT = Settings()
