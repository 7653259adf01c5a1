"""An append-only log stored as a directory of sequentially numbered JSON records."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from claimtide import files

RECORDS_PER_SEGMENT = 1_000

_NUMBERED_NAME_PATTERN = re.compile(r"(\d+)(?:\.json)?")


class Journal:
    """A single-writer progress log. Appends are atomic, so a crash leaves no partial record.

    Records are grouped into *segment* subdirectories, and only the latest is listed. Finding the
    latest record therefore stays fast as the log grows, and old segments may be deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = 0

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty."""
        if self._seen and not files.exists(self._spark, self._path(self._seen + 1)):
            return self._seen
        for segment in sorted(self._numbers_in(self._folder), reverse=True):
            if seq_nums := self._numbers_in(self._shelf(segment)):
                self._seen = max(seq_nums)
                return self._seen
        return 0

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if there is none."""
        seq_num = self.last_number()
        return self.read(seq_num) if seq_num else {}

    def read(self, seq_num: int) -> dict:
        """Read the record with the given sequence number."""
        return json.loads(files.read_text(self._spark, self._path(seq_num)))

    def write(self, seq_num: int, record: dict) -> None:
        """Append the next record; fail if its sequence number already exists."""
        files.write_new_text(self._spark, self._path(seq_num), json.dumps(record))
        self._seen = seq_num

    def _numbers_in(self, folder: str) -> list[int]:
        names = files.list_names(self._spark, folder)
        return [
            int(match[1])
            for match in map(_NUMBERED_NAME_PATTERN.fullmatch, names)
            if match
        ]

    def _shelf(self, segment: int) -> str:
        return f"{self._folder}/{segment:06d}"

    def _path(self, seq_num: int) -> str:
        return f"{self._shelf(seq_num // RECORDS_PER_SEGMENT)}/{seq_num:09d}.json"
