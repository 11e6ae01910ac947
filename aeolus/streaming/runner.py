"""Running streaming queries until their source is drained, or part of the way."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

Starter = Callable[[Callable[[DataStreamWriter], DataStreamWriter]], StreamingQuery]


def run_until(start: Starter, stop_after_batches: int | None = None) -> StreamingQuery:
    """Run one stream over everything available, however long that takes.

    ``start`` receives a function that sets the trigger and returns the started
    query. With ``stop_after_batches`` the query is stopped once that many
    batches with input have committed; it ends by itself if there are fewer.
    """
    query = start(lambda writer: writer.trigger(availableNow=True))
    try:
        if stop_after_batches is None:
            query.awaitTermination()
        done: set[int] = set()
        while query.isActive and len(done) < stop_after_batches:
            done.update(p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0)
            time.sleep(0.05)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
