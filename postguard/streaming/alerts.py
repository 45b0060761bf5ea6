"""Alerts on accounts whose flagged posts pile up, raised while the feed runs.

Spark keeps two kinds of state: which posts have been flagged before, so that a redelivery never counts
again, and each account's last few posts since its latest alert. Both are saved with every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from postguard.operators import posts as po
from postguard.session import ROCKSDB, STATE_PROVIDER
from postguard.streaming.sinks import batch_log_writer


class FirstDelivery(StatefulProcessor):
    """Lets each post through once: its earliest row of the first micro-batch that has it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        first = min((r.micros, r.user_id) for r in rows)
        if not self.seen.exists():
            self.seen.update((True,))
            yield Row(post_id=key[0], user_id=first[1], micros=first[0])

    def close(self) -> None:
        """Nothing is held open."""


class PileUps(StatefulProcessor):
    """Numbers the alerts of each account, and remembers its last few posts."""

    def __init__(self, n: int, span: int):
        self.n, self.span = n, span

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.account = handle.getValueState("account", "alerts long, micros array<long>, post_ids array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        alerts, micros, ids = self.account.get() if self.account.exists() else (0, [], [])
        new = sorted((r.micros, r.post_id) for r in rows)
        raised, waiting = pile_ups([*zip(micros, ids, strict=True)], new, self.n, self.span)
        self.account.update((alerts + len(raised), [m for m, _ in waiting], [i for _, i in waiting]))
        for number, group in enumerate(raised, alerts + 1):
            yield Row(user_id=key[0], alert=number, micros=group[-1][0], post_ids=[i for _, i in group])

    def close(self) -> None:
        """Nothing is held open."""


def repeat_offender_alerts(posts: DataFrame, flag: Column, n: int = 3, hours: float = 24) -> DataFrame:
    """Stream an alert whenever an account has ``n`` flagged posts within ``hours``.

    ``flag`` is the verdict, evaluated on the cleaned text in column ``clean``. A post counts once, at its earliest flagged
    delivery, and belongs to one alert at most. Returns ``user_id``, ``alert`` (its number within the account, from 1),
    ``alerted_at`` (arrival of its last post) and ``post_ids``, in order of arrival and then id. Rows without an id, an
    account or a time of arrival are ignored.

    Posts must come in order of arrival, with equal times in one micro-batch; then batches don't matter. An account's flagged
    posts of one micro-batch are sorted in memory, so ``maxFilesPerTrigger`` bounds what a spam account takes.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    flagged = po.with_flag(posts, flag).where("flagged and post_id is not null and user_id is not null and arrived_at is not null")
    first = flagged.select("post_id", "user_id", F.unix_micros("arrived_at").alias("micros")).groupBy("post_id").transformWithState(
        FirstDelivery(), "post_id long, user_id long, micros long", "Append", "None")
    found = first.groupBy("user_id").transformWithState(
        PileUps(n, int(hours * 3_600_000_000)), "user_id long, alert long, micros long, post_ids array<long>", "Append", "None")
    return found.select("user_id", "alert", F.timestamp_micros("micros").alias("alerted_at"), "post_ids")


def pile_ups(
    waiting: list[tuple[int, int]], new: Iterable[tuple[int, int]], n: int, span: int,
) -> tuple[list[list[tuple[int, int]]], list[tuple[int, int]]]:
    """Groups of ``n`` successive (time, id) within ``span``, none in two groups, and the last few that may still join one."""
    raised, waiting = [], list(waiting)
    for post in new:
        waiting.append(post)
        if len(waiting) == n:
            if post[0] - waiting[0][0] <= span:
                raised.append(waiting)
                waiting = []
            else:
                waiting = waiting[1:]
    return raised, waiting


def follow_alerts(alerts: DataFrame, log_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start to write alerts to the batch log at ``log_root`` as they are raised; by default, up to the end of the input.

    With the same checkpoint, a new start goes on where the last one stopped, without losing or repeating an alert.
    """
    conf = alerts.sparkSession.conf
    before = conf.get(STATE_PROVIDER)
    conf.set(STATE_PROVIDER, ROCKSDB)  # this kind of state needs it; a query keeps the settings that it starts with
    try:
        writer = alerts.writeStream.foreachBatch(batch_log_writer(log_root)).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        conf.set(STATE_PROVIDER, before)
