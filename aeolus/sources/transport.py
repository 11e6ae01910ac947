"""Transports that call the weather archive service from Spark tasks."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from bisect import insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Response:
    """One answer of the service: status, body, error text and elapsed time."""

    status: int | None
    body: str | None
    error: str | None
    elapsed_ms: float


@dataclass(frozen=True)
class HttpTransport:
    """Plain HTTP GET with a timeout and a bounded number of retries.

    Retries apply to connection failures and to 429 and 5xx answers, with a
    linear back-off; any final answer, success or not, is returned as data.
    """

    timeout_s: float = 30.0
    retries: int = 1
    backoff_s: float = 0.5

    def get(self, url: str) -> Response:
        return next(answer for _, answer in self.get_each([url]))

    def get_each(self, urls: Iterable[str]) -> Iterator[tuple[int, Response]]:
        """Each URL's position and final answer, as soon as it has one.

        There is one call at a time. While a failed call waits for its next
        attempt, the calls after it are made.
        """
        waiting: deque[tuple[float, int, str, int, float]] = deque()
        new = enumerate(urls)
        upcoming = next(new, None)
        while waiting or upcoming:
            if waiting and (upcoming is None or waiting[0][0] <= time.monotonic()):
                due, position, url, attempt, start = waiting.popleft()
                time.sleep(max(0.0, due - time.monotonic()))
            else:
                (position, url), attempt, start = upcoming, 0, time.monotonic()
                upcoming = next(new, None)
            answer, final = self._call(url, start)
            if final or attempt >= self.retries:
                yield position, answer
            else:
                due = time.monotonic() + self.backoff_s * (attempt + 1)
                insort(waiting, (due, position, url, attempt + 1, start))

    def _call(self, url: str, start: float) -> tuple[Response, bool]:
        """The answer to one call, and whether another attempt would be useless."""
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return Response(resp.status, body, None, (time.monotonic() - start) * 1000), True
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return (Response(exc.code, body, str(exc), (time.monotonic() - start) * 1000),
                    exc.code != 429 and exc.code < 500)
        except (urllib.error.URLError, OSError, ValueError) as exc:
            return Response(None, None, str(exc), (time.monotonic() - start) * 1000), False
