"""Progress logging and graceful shutdown for streaming queries."""

import logging
import signal
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

POLL_SECONDS = 0.5


@contextmanager
def stop_signals() -> Iterator[threading.Event]:
    """Yield an event that SIGINT and SIGTERM set, instead of terminating the process, while the context is active."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def supervise(query: StreamingQuery, stop_requested: threading.Event) -> None:
    """Log the query's progress until it terminates, fails or is asked to stop.

    An in-flight batch is allowed to finish first. Interrupting it would also be safe, but would waste its work
    and send duplicate messages to Kafka after a restart.
    """
    last_logged_id, terminated = None, False
    while not terminated:
        terminated = query.awaitTermination(POLL_SECONDS)
        progress = query.lastProgress
        batch_finished = (
            progress is not None
            and progress.numInputRows > 0
            and progress.batchId != last_logged_id
        )
        if batch_finished:
            last_logged_id = progress.batchId
            row_count = progress.numInputRows
            log.info(
                "%s: batch %d, %d rows in %d ms",
                query.name,
                last_logged_id,
                row_count,
                progress.batchDuration,
            )
        if stop_requested.is_set() and (
            batch_finished or not query.status["isTriggerActive"]
        ):
            query.stop()
