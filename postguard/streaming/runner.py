"""Run a ``foreachBatch`` streaming query to completion, to a batch limit, or a timeout.

A bounded run counts only batches that hold input. When the limit is
reached the query is stopped; if the engine has already started another
batch, that batch is aborted before it writes or commits, so the next run
with the same checkpoint processes it first. Nothing is lost or repeated.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_STOP_MARK = "bounded stream reached its batch limit"


class BatchLimitReached(RuntimeError):
    """Raised inside a batch that must not run because the limit was reached."""


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], bool | None],
    checkpoint: str,
    num_batches: int | None = None,
    trigger: dict | None = None,
    timeout: float | None = None,
) -> int:
    """Run ``handle`` on each micro-batch of ``stream``; return the batches handled.

    ``num_batches`` of None runs until the input ends (available-now trigger)
    or ``timeout`` seconds pass; otherwise it must be at least 1. ``trigger``
    defaults to available-now; pass ``{"processingTime": "60 seconds"}`` for a
    live feed. ``handle`` may return True to stop after the batch it was given. An error
    that it raises ends the run and is raised again here.
    """
    if num_batches is not None and num_batches < 1:
        raise ValueError("num_batches must be at least 1, or None for no limit")
    done = {"batches": 0, "last": -1}
    reached = threading.Event()
    failed: list[Exception] = []

    def guarded(batch: DataFrame, batch_id: int) -> None:
        if reached.is_set():
            raise BatchLimitReached(_STOP_MARK)
        if batch.isEmpty():
            return
        try:
            enough = handle(batch, batch_id)
        except Exception as err:
            failed.append(err)
            raise
        done["batches"] += 1
        done["last"] = batch_id
        if enough or done["batches"] == num_batches:
            reached.set()

    writer = stream.writeStream.foreachBatch(guarded).option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    try:
        _await(query, reached, timeout, lambda: done["last"])
    except StreamingQueryException as err:
        raise failed[0] if failed else err
    return done["batches"]


def _committed(query: StreamingQuery, batch_id: int) -> bool:
    progress = query.lastProgress
    return progress is not None and progress.get("batchId", -1) >= batch_id


def _await(query: StreamingQuery, reached: threading.Event, timeout: float | None,
           last_handled: Callable[[], int]) -> None:
    """Wait for the end of input, the batch limit or the timeout, then stop the query.

    At the batch limit the query is stopped only once the engine reports the
    last handled batch as finished, which it does after committing it, so a
    restart does not run that batch again, however long that takes.
    """
    try:
        waited = 0.0
        while query.isActive:
            if timeout is not None and waited >= timeout:
                break
            if reached.is_set():
                while query.isActive and not _committed(query, last_handled()):
                    query.awaitTermination(0.1)
                break
            query.awaitTermination(0.2)
            waited += 0.2
    except Exception as err:
        if _STOP_MARK not in str(err):
            raise
    finally:
        query.stop()
    error = query.exception()
    if error is not None and _STOP_MARK not in str(error):
        raise error
