"""Storage layout for the scheduled jobs' state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from claimtide.plans.load import Location
from claimtide.runtime import new_scratch_folder


@dataclass(frozen=True)
class Layout:
    """Root folders for profiles, watermarks and documents, possibly on different file systems."""

    profiles: str
    marks: str
    documents: str

    @classmethod
    def under(cls, base_path: str) -> Layout:
        """Create a layout with all three folders directly under ``base_path``."""
        return cls(
            f"{base_path}/profiles", f"{base_path}/marks", f"{base_path}/documents"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Layout:
        """Create a layout with empty state in the session's shared scratch folder."""
        return cls.under(new_scratch_folder(spark, "state"))

    def profile(self, job: str, name: str) -> Location:
        """Return the data and watermark paths for one of a job's profiles."""
        return Location(f"{self.profiles}/{job}/{name}", f"{self.marks}/{job}/{name}")

    def document_store(self, name: str) -> Location:
        """Return the data and watermark paths for a document type."""
        return Location(f"{self.documents}/{name}", f"{self.marks}/documents/{name}")

    def links(self, name: str) -> str:
        """Return the path of the lookup table a document job uses to resolve references."""
        return f"{self.profiles}/links/{name}"
