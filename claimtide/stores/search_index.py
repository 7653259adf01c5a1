"""Send documents to a search index in the Elasticsearch and OpenSearch bulk format.

Every action replaces or deletes a document by id. Actions are therefore idempotent: resending
one in a task retry or a rerun has the same effect as sending it once.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError, URLError
from urllib.request import Request, urlopen
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import files
from claimtide.functions.columns import alias_columns
from claimtide.runtime import materialize
from claimtide.stores.parquet import DELETED_COLUMN

RECEIPT_SCHEMA = "index_name string, action string, document_id string"
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_RETRYABLE_STATUSES = {
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
}
# A delete action spans one line; an index action spans two.
_ACTION_PATTERN = r'\{"(?:delete":|index":[^\n]*\n)[^\n]*'


def build_bulk_actions(
    documents_df: DataFrame, index: str, id_column: Column | str | None = None
) -> DataFrame:
    """Build one bulk action per document, with the receipt columns and the ``payload`` to send.

    Documents whose ``is_deleted`` is true are deleted from the index; all others are indexed.
    Without an ``id_column``, the document id is a hash of its content.
    """
    is_deleted = (
        F.col(DELETED_COLUMN)
        if DELETED_COLUMN in documents_df.columns
        else F.lit(False)
    )
    json_df = documents_df.select(
        *alias_columns(
            action=F.when(is_deleted, "delete").otherwise("index"),
            given_id=F.lit(None) if id_column is None else id_column,
            body=F.to_json(
                F.struct(*documents_df.drop(DELETED_COLUMN).columns), JSON_OPTIONS
            ),
        )
    )
    document_id = F.coalesce(F.col("given_id").cast("string"), F.sha2("body", 256))
    target = F.struct(*alias_columns(_index="index_name", _id="document_id"))
    lines = F.to_json(F.create_map("action", target)), F.when(
        json_df.action == "index", json_df.body
    )
    return json_df.withColumns(
        {"index_name": F.lit(index), "document_id": document_id}
    ).select(
        "index_name",
        "action",
        "document_id",
        F.concat_ws("\n", *lines).alias("payload"),
    )


class SearchIndex(Protocol):
    """A sink for bulk actions."""

    def send(self, actions_df: DataFrame) -> DataFrame:
        """Deliver all actions or raise; return one ``RECEIPT_SCHEMA`` row per action."""


@dataclass(frozen=True)
class BulkFolder:
    """Writes each delivery as a directory of bulk files, for a loader or an air-gapped index.

    Directory names sort in delivery order; a ``_SUCCESS`` file marks a directory as complete.
    """

    path: str
    actions_per_file: int = 5_000

    def send(self, actions_df: DataFrame) -> DataFrame:
        """Write the actions and return receipts read back from the output files."""
        output_dir = f"{self.path}/{time.time_ns()}-{uuid4().hex[:8]}"
        writer = actions_df.select("payload").write.option(
            "maxRecordsPerFile", self.actions_per_file
        )
        writer.text(output_dir)
        return _read_actions(actions_df.sparkSession, [output_dir]).drop("document")

    def delivered(self, spark: SparkSession) -> DataFrame:
        """Return a receipt for every written action, with its JSON ``document`` if present."""
        paths = [f"{self.path}/{name}" for name in files.list_names(spark, self.path)]
        return _read_actions(spark, paths)


def _read_actions(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parse bulk files, reading each whole because an action's document is on the next line."""
    files_df = spark.read.schema("value string").text(paths, wholetext=True)
    entries_df = files_df.select(
        F.explode(F.regexp_extract_all("value", F.lit(_ACTION_PATTERN), 0))
    )
    lines = F.split("col", "\n")
    action_map = F.from_json(
        lines[0], "map<string, struct<_index: string, _id: string>>"
    )
    actions_df = entries_df.select(
        F.explode(action_map).alias("action", "target"), F.get(lines, 1)
    )
    receipt_cols = alias_columns(
        index_name="target._index", action="action", document_id="target._id"
    )
    return actions_df.toDF("action", "target", "document").select(
        *receipt_cols, "document"
    )


def post_json_lines(
    url: str, headers: Mapping[str, str], body: bytes, timeout: float
) -> dict:
    """POST newline-delimited JSON and return the parsed response."""
    request = Request(url, body, {**headers, "Content-Type": "application/x-ndjson"})
    with urlopen(request, timeout=timeout) as response:
        return json.load(response)


@dataclass(frozen=True)
class BulkEndpoint:
    """Posts actions to ``<url>/_bulk`` from at most ``connections`` concurrent tasks.

    Credentials are passed in ``headers``. Transient failures are retried with exponential
    backoff; a permanently rejected document fails the job.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32
    request_bytes: int = 5 * 2**20
    attempts: int = 6
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 120.0
    post: Callable[[str, Mapping[str, str], bytes, float], dict] = post_json_lines

    def send(self, actions_df: DataFrame) -> DataFrame:
        """Post the actions and return receipts for those the index accepted."""
        sent_df = actions_df.repartition(self.connections).mapInArrow(
            self._send_task, RECEIPT_SCHEMA
        )
        return materialize(sent_df, "receipts")

    def _send_task(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffer_bytes = [], 0
            for payload in batch["payload"].to_pylist():
                buffer.append(f"{payload}\n".encode())
                buffer_bytes += len(buffer[-1])
                if buffer_bytes >= self.request_bytes:
                    self._deliver(buffer)
                    buffer, buffer_bytes = [], 0
            if buffer:
                self._deliver(buffer)
            yield batch.drop_columns("payload")

    def _deliver(self, payloads: list[bytes]) -> None:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            payloads = self._post_once(payloads)
            if not payloads:
                return
        raise ConnectionError(
            f"the index stayed busy or unreachable for {len(payloads)} documents"
        )

    def _post_once(self, payloads: list[bytes]) -> list[bytes]:
        """Send one bulk request and return the payloads to retry."""
        url = f"{self.url.rstrip('/')}/_bulk"
        try:
            response = self.post(
                url, self.headers, b"".join(payloads), self.timeout_seconds
            )
        except (URLError, ConnectionError, TimeoutError) as error:
            if isinstance(error, HTTPError) and error.code not in _RETRYABLE_STATUSES:
                raise
            return payloads
        results = [result for item in response["items"] for result in item.values()]
        failures = [
            pair for pair in zip(payloads, results, strict=True) if "error" in pair[1]
        ]
        for _, result in failures:
            if result["status"] not in _RETRYABLE_STATUSES:
                raise ValueError(
                    f"the index rejected {result['_id']}: {result['error']}"
                )
        return [payload for payload, _ in failures]
