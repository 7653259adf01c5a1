"""High watermarks: the maximum tracking column value that a load has stored so far."""

from __future__ import annotations

from datetime import datetime
from enum import Enum

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType, TimestampType

from claimtide.stores.journal import Journal

WatermarkValue = datetime | int

# Initial values for a load with no saved watermark. The timestamp is just after the placeholder
# 1900-01-01 00:00:00 that the source assigns to rows that were never updated.
INITIAL_TIME_WATERMARK = datetime.fromisoformat("1900-01-01 23:00:01")
INITIAL_KEY_WATERMARK = 0


class TrackingType(Enum):
    """The type of tracking column used by an incremental load."""

    TIMESTAMP = "timestamp"
    KEY = "key"

    @property
    def first_mark(self) -> WatermarkValue:
        """The initial watermark for a load that has never run."""
        return (
            INITIAL_TIME_WATERMARK
            if self is TrackingType.TIMESTAMP
            else INITIAL_KEY_WATERMARK
        )

    def accepts(self, column_type: DataType) -> bool:
        """Return whether ``column_type`` is compatible with this tracking type."""
        if self is TrackingType.TIMESTAMP:
            return isinstance(column_type, TimestampType | TimestampNTZType)
        return isinstance(column_type, IntegralType)

    def parse(self, text: str) -> WatermarkValue:
        """Parse a watermark that was serialized with ``str``."""
        return (
            datetime.fromisoformat(text)
            if self is TrackingType.TIMESTAMP
            else int(text)
        )


class Watermark:
    """The persisted watermark of one load. Previous values remain in the directory as history."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tracking: TrackingType,
        first: WatermarkValue | None = None,
    ):
        self.path = path
        self._journal = Journal(spark, path)
        self._tracking = tracking
        self._first = tracking.first_mark if first is None else first

    def read(self) -> WatermarkValue:
        """Return the latest saved watermark, or the initial value if there is none."""
        record = self._journal.latest()
        return self._tracking.parse(record["mark"]) if record else self._first

    def save(self, value: WatermarkValue) -> None:
        """Save ``value`` as the watermark, preserving 64-bit keys and microsecond precision."""
        self._journal.write(self._journal.last_number() + 1, {"mark": str(value)})
