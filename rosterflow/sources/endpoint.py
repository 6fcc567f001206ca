"""HTTP sink that posts rows from the executors.

Delivery is at least once: when Spark reruns a lost task, that task's rows are posted again.
"""

import logging
import sys
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from typing import NamedTuple

import pyarrow as pa
import requests
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

REQUEST_TIMEOUT_SECONDS = 10
TOO_MANY_REQUESTS, SERVICE_UNAVAILABLE = 429, 503

_HEADERS = {"Content-Type": "application/json"}
_log = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Endpoint:
    """HTTP endpoint settings. ``in_flight`` is the maximum number of concurrent requests per task.

    Each task calls ``open_session`` once; use it to configure credentials or proxies.
    """

    url: str
    timeout: float = REQUEST_TIMEOUT_SECONDS
    open_session: Callable[[], requests.Session] = requests.Session
    in_flight: int = 1


@dataclass(frozen=True)
class RetryPolicy:
    """Per-row attempt limit and exponential backoff settings."""

    max_attempts: int = 3
    first_wait_seconds: float = 1.0
    max_wait_seconds: float = 60.0

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    def wait_before(self, attempt_no: int) -> float:
        """Return the backoff in seconds before the given attempt (1-based)."""
        return min(
            self.first_wait_seconds * 2 ** (attempt_no - 2), self.max_wait_seconds
        )


SINGLE_ATTEMPT = RetryPolicy(max_attempts=1)


class AdaptiveRateLimiter:
    """Per-task rate limiter. HTTP 429 halves the rate; any other outcome raises it linearly up to the maximum."""

    SLOWEST_SHARE = 1 / 64
    RECOVERY_SHARE = 1 / 50
    CATCH_UP_SECONDS = 0.002

    def __init__(self, max_per_second: float, clock=time.monotonic, sleep=time.sleep):
        self.max_per_second = self.per_second = max_per_second
        self._clock, self._sleep = clock, sleep
        self._last_turn = clock()
        self._turns = threading.Lock()

    def wait_for_turn(self) -> None:
        """Block until the next request is allowed. Compensates for oversleep without bursting after a slow response."""
        with self._turns:
            now = self._clock()
            self._last_turn = max(
                now - self.CATCH_UP_SECONDS, self._last_turn + 1 / self.per_second
            )
            if self._last_turn > now:
                self._sleep(self._last_turn - now)

    def adapt(self, http_status: int | None, pause_seconds: float = 0.0) -> None:
        """Adjust the rate based on the latest response status, and pause all requests for ``pause_seconds``."""
        if pause_seconds:
            with self._turns:
                self._last_turn = max(self._last_turn, self._clock() + pause_seconds)
        if http_status == TOO_MANY_REQUESTS:
            self.per_second = max(
                self.per_second / 2, self.max_per_second * self.SLOWEST_SHARE
            )
        else:
            self.per_second = min(
                self.per_second + self.max_per_second * self.RECOVERY_SHARE,
                self.max_per_second,
            )


def parse_retry_after(header: str | None) -> float:
    """Parse a ``Retry-After`` header (seconds or HTTP date) into a delay in seconds, or 0 if missing or malformed."""
    for parse_seconds in (
        float,
        lambda date: parsedate_to_datetime(date).timestamp() - time.time(),
    ):
        with suppress(TypeError, ValueError):
            return max(0.0, parse_seconds(header))
    return 0.0


class _Response(NamedTuple):
    http_status: int | None
    error_text: str | None
    attempt_count: int
    sent_at: datetime
    latency_ms: int
    timed_out: bool
    retry_from: float

    @property
    def is_worth_retrying(self) -> bool:
        return (
            self.timed_out
            or self.http_status == TOO_MANY_REQUESTS
            or 500 <= (self.http_status or 0) <= 599
        )


_RESPONSE_SCHEMA = pa.schema(
    {
        "http_status": pa.int32(),
        "error_text": pa.string(),
        "attempt_count": pa.int32(),
        "sent_at": pa.timestamp("us"),
        "latency_ms": pa.int32(),
    }
)


@dataclass
class EndpointClient:
    """Per-task HTTP client with retries and optional rate limiting."""

    session: requests.Session
    endpoint: Endpoint
    retries: RetryPolicy
    pacer: AdaptiveRateLimiter | None

    def post_all(self, payloads: list[str]) -> list[_Response]:
        """Post each payload and return its final response. Backoff applies once per retry round, not per row."""
        responses = self._attempt(payloads, 1)
        for attempt_no in range(2, self.retries.max_attempts + 1):
            retry_indices = [
                i for i, response in enumerate(responses) if response.is_worth_retrying
            ]
            if not retry_indices:
                break
            retry_after = (
                max(responses[i].retry_from for i in retry_indices) - time.monotonic()
            )
            time.sleep(max(self.retries.wait_before(attempt_no), retry_after))
            for i, response in zip(
                retry_indices,
                self._attempt([payloads[i] for i in retry_indices], attempt_no),
            ):
                responses[i] = response
        failures = Counter(
            resp.http_status
            for resp in responses
            if resp.error_text or resp.http_status >= 400
        )
        if failures:
            _log.warning(
                "%d of %d rows failed, by HTTP status: %s",
                failures.total(),
                len(responses),
                dict(failures),
            )
        return responses

    def _attempt(self, payloads: list[str], attempt_no: int) -> list[_Response]:
        if self.endpoint.in_flight == 1:
            return [self._post(payload, attempt_no) for payload in payloads]
        with ThreadPoolExecutor(self.endpoint.in_flight) as pool:
            return list(
                pool.map(lambda payload: self._post(payload, attempt_no), payloads)
            )

    def _post(self, payload: str, attempt_no: int) -> _Response:
        if self.pacer:
            self.pacer.wait_for_turn()
        sent_at = datetime.now(UTC).replace(tzinfo=None)
        start_time = time.monotonic()
        http_status = None
        error_text = None
        timed_out = False
        delay = 0.0
        try:
            response = self.session.post(
                self.endpoint.url,
                data=payload.encode(),
                headers=_HEADERS,
                timeout=self.endpoint.timeout,
            )
            http_status = response.status_code
            if http_status in (TOO_MANY_REQUESTS, SERVICE_UNAVAILABLE):
                delay = min(
                    parse_retry_after(response.headers.get("Retry-After")),
                    self.retries.max_wait_seconds,
                )
        except OSError as error:
            error_text = f"{type(error).__name__}: {error}"
            timed_out = isinstance(error, (requests.Timeout, TimeoutError))
        if self.pacer:
            self.pacer.adapt(http_status, delay)
        latency_ms = int((time.monotonic() - start_time) * 1000)
        return _Response(
            http_status,
            error_text,
            attempt_no,
            sent_at,
            latency_ms,
            timed_out,
            time.monotonic() + delay,
        )


def post_payloads(
    df: DataFrame,
    endpoint: Endpoint,
    retry_policy: RetryPolicy = SINGLE_ATTEMPT,
    task_requests_per_second: float | None = None,
) -> DataFrame:
    """POST the ``payload`` column of each row and add the result of its final attempt.

    The added columns are ``http_status``, ``error_text``, ``attempt_count``, ``sent_at`` and ``latency_ms``. A failed
    request never fails the job, and failures are logged without their payloads. Every action on the result posts the
    rows again, so write it once and read the output back for downstream use.
    """

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate_limiter = (
            AdaptiveRateLimiter(task_requests_per_second)
            if task_requests_per_second
            else None
        )
        with endpoint.open_session() as session:
            client = EndpointClient(session, endpoint, retry_policy, rate_limiter)
            for batch in batches:
                responses = client.post_all(batch.column("payload").to_pylist())
                arrays = [
                    pa.array(
                        [getattr(response, field.name) for response in responses],
                        field.type,
                    )
                    for field in _RESPONSE_SCHEMA
                ]
                yield pa.record_batch(
                    [*batch.columns, *arrays],
                    names=[*batch.schema.names, *_RESPONSE_SCHEMA.names],
                )

    response_schema = from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True)
    return df.mapInArrow(post_partition, StructType([*df.schema, *response_schema]))
