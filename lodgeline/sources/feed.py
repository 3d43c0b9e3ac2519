"""HTTP client for the paginated feed. Maps a DataFrame of requests to a DataFrame of response pages."""

from __future__ import annotations

import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lodgeline.schemas import INPUT_TABLES

PAGE_KEY = ["run_id", "page_number"]


def request_headers(
    page_size: Column, page_number: Column, date_filter: Column
) -> Column:
    """Build a map column of request headers. The feed expects pagination and filters in headers, not in the URL."""
    filters = F.struct(
        F.struct(date_filter.alias("ApplicationLastUpdatedFrom")).alias("filters")
    )
    headers = {
        "PageSize": page_size.cast("string"),
        "PageNumber": page_number.cast("string"),
        "filters": F.to_json(filters, {"ignoreNullFields": "true"}),
    }
    return F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values()))


@dataclass(frozen=True)
class HttpFeed:
    """Feed client that runs on executors, rate limited to one request per `pause_seconds` across all `connections`.

    A failed request is recorded as a page and isn't retried, and the task then skips the rest of that
    run. Override `open_url` to add a proxy or credentials.
    """

    url: str
    pause_seconds: float = 0.3
    timeout_seconds: float = 30
    connections: int = 1
    open_url: Callable[..., Any] = urllib.request.urlopen

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch pages for request rows with `run_id`, `page_number`, `headers` and `open_ended` columns.

        An open-ended run has no known page count and stops at the first empty page. Requests past the end of a run
        are skipped. Every evaluation resends the requests, so materialize the result before using it.
        """
        schema = INPUT_TABLES["feed_pages"]
        # Keep an open-ended run in one partition: a second connection would start past its last page and leave a gap.
        page_partition_key = F.when(~F.col("open_ended"), F.col("page_number"))
        partitioned_df = requests.repartitionByRange(
            self.connections, "run_id", page_partition_key
        )
        sorted_df = partitioned_df.sortWithinPartitions(*PAGE_KEY)
        return sorted_df.mapInArrow(self._fetcher(to_arrow_schema(schema)), schema)

    def _fetcher(self, page_schema) -> Callable:
        # The closure captures plain values and has its own imports, so executors don't need this package installed.
        url = self.url
        timeout = self.timeout_seconds
        open_url = self.open_url
        delay_seconds = self.pause_seconds * self.connections

        def fetch_partition(batches):
            import http.client
            import json
            import time
            import urllib.error
            import urllib.request
            from datetime import datetime, timezone

            import pyarrow as pa

            def send_request(headers):
                try:
                    try:
                        response = open_url(
                            urllib.request.Request(url, headers=headers),
                            timeout=timeout,
                        )
                    except urllib.error.HTTPError as http_error:
                        response = http_error
                    with response:
                        return response.status, response.read().decode(
                            "utf-8", "replace"
                        )
                except (OSError, http.client.HTTPException):
                    return None, None

            def should_stop_run(request, status, body):
                try:
                    envelope = (
                        json.loads(body)
                        if status is not None and status < 400
                        else None
                    )
                except ValueError:
                    return True
                if not isinstance(envelope, dict) or not isinstance(
                    envelope.get("Application"), list
                ):
                    return True
                if type(envelope.get("TotalPages")) is int:
                    return request["page_number"] >= envelope["TotalPages"]
                return request["open_ended"] and not envelope["Application"]

            stopped_run_id = None
            for request in (row for batch in batches for row in batch.to_pylist()):
                if request["run_id"] == stopped_run_id:
                    continue
                status, body = send_request(dict(request["headers"]))
                fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                page = {
                    **request,
                    "fetched_at": fetched_at,
                    "http_status": status,
                    "body": body,
                }
                yield pa.RecordBatch.from_pylist([page], page_schema)
                if should_stop_run(request, status, body):
                    stopped_run_id = request["run_id"]
                time.sleep(delay_seconds)

        return fetch_partition
