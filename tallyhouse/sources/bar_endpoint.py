"""Clients for the market-data endpoint, which returns all symbols' daily bars for a given date.

The address and API key come from the Spark settings ``spark.tallyhouse.bars.endpoint`` and
``spark.tallyhouse.bars.token``. The address is one of:

* a URL template with ``{date}``, and ``{key}`` for the API key. Executors call it once per date.
* a landing directory of prefetched responses, stored as Parquet under ``asof_date=<date>/``.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tallyhouse.sources import filesystem
from tallyhouse.sources.schemas import BAR_RESPONSES, to_ddl, create_empty_df

ENDPOINT_SETTING = "spark.tallyhouse.bars.endpoint"
# Spark redacts settings with "token" in their name from its logs.
TOKEN_SETTING = "spark.tallyhouse.bars.token"

AUTH_ERROR_STATUSES = (401, 403)
RETRY_STATUSES = (429, 500, 502, 503, 504)


class EndpointUnreachable(ConnectionError):
    """Raised when the endpoint returns no response, as opposed to an error status."""


@dataclass(frozen=True)
class FolderEndpoint:
    """File-backed endpoint that reads responses fetched by another process."""

    address: str

    def fetch(self, spark: SparkSession, days: Sequence[date]) -> DataFrame:
        """Read the responses for the given dates without listing or scanning other partitions."""
        if not filesystem.exists(spark, self.address):
            raise EndpointUnreachable(f"no market-data folder at {self.address}")
        partition_paths = [f"{self.address}/asof_date={day}" for day in days]
        existing_paths = [
            path for path in partition_paths if filesystem.exists(spark, path)
        ]
        if not existing_paths:
            return create_empty_df(spark, BAR_RESPONSES)
        reader = spark.read.schema(to_ddl(BAR_RESPONSES)).option(
            "basePath", self.address
        )
        return reader.parquet(*existing_paths)


@dataclass(frozen=True)
class UrlEndpoint:
    """Endpoint accessed over HTTP or any other URL scheme that ``urllib`` supports."""

    address: str
    key: str = field(default="", repr=False)
    timeout_seconds: float = 60
    attempts: int = 4
    backoff_seconds: float = 1

    def get(self, day: date) -> tuple[int, str]:
        """Return the response status and body for one date, retrying transient failures.

        Error statuses are returned normally, except auth errors, which raise ``PermissionError``.
        """
        url = self.address.format(date=day, key=quote(self.key, safe=""))
        last_response = None
        for attempt in range(self.attempts):
            time.sleep(self.backoff_seconds * (2**attempt - 1))
            try:
                with urlopen(url, timeout=self.timeout_seconds) as response:
                    return response.status or 200, response.read().decode(
                        errors="replace"
                    )
            except HTTPError as error:
                if error.code in AUTH_ERROR_STATUSES:
                    raise PermissionError(f"{self.address} refused the key") from None
                last_response = error.code, error.read().decode(errors="replace")
                if error.code not in RETRY_STATUSES:
                    break
            except (OSError, HTTPException) as error:
                last_error = error
        if last_response is None:
            raise EndpointUnreachable(
                f"no answer from {self.address} for {day}"
            ) from last_error
        return last_response

    def fetch(self, spark: SparkSession, days: Sequence[date]) -> DataFrame:
        """Lazily fetch each date's response in its own task. Every action repeats the requests."""

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for day in (days[index] for index in batch["id"]):
                    now = datetime.now(timezone.utc).replace(tzinfo=None)
                    yield pd.DataFrame([(now, day, *self.get(day))])

        output_schema = {
            name: dtype
            for name, dtype in BAR_RESPONSES.items()
            if name != "response_id"
        }
        return (
            spark.range(len(days), numPartitions=max(len(days), 1))
            .mapInPandas(fetch_partition, to_ddl(output_schema))
            .select(xxhash64("asof_date", "fetched_at").alias("response_id"), "*")
        )


Endpoint = FolderEndpoint | UrlEndpoint


def configured_endpoint(spark: SparkSession) -> Endpoint:
    """Build the endpoint from the Spark session's configuration."""
    address = spark.conf.get(ENDPOINT_SETTING, None)
    if not address:
        raise ValueError(
            f"set {ENDPOINT_SETTING} to the address of the market-data endpoint"
        )
    if "{date}" in address:
        return UrlEndpoint(address, spark.conf.get(TOKEN_SETTING, ""))
    return FolderEndpoint(address.rstrip("/"))
