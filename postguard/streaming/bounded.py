"""Run a streaming job over whole arrival windows, however the feed cuts them.

A micro-batch may hold several windows, or only a part of one. Posts of windows that may
still grow wait in the checkpoint folder until a later window has begun. Every step takes the
posts that waited and the new ones, handles the complete windows and keeps the rest. Two
folders are used in turn for what waits, so a step that fails leaves the last good one, and
neither storage nor reading grows with the age of the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postguard.streaming.runner import run_batches
from postguard.streaming.windows import tag_arrival_windows

_STATE = "turn long, step long, batch long, window long"


def run_windows(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, num_windows: int | None = None,
    num_batches: int | None = None, trigger: dict | None = None, timeout: float | None = None,
) -> int:
    """Handle arrival windows that hold posts, each once and as a whole; return their number.

    ``handle`` gets the posts of one or more windows and the number of the step, from 0. A step
    that failed is repeated under the same number, so output kept by that number is
    replaced. ``num_windows`` stops after so many windows; further runs with the same checkpoint go
    on with the next one. The other settings are those of :func:`run_batches`. The last window
    is complete once the input has ended; a run that is stopped before leaves it to the next
    one. Posts that arrive for a window handled before come along with the next step and don't count.
    """
    if num_windows is not None and num_windows < 1:
        raise ValueError("num_windows must be at least 1, or None for no limit")
    waiting = _Waiting(stream, checkpoint)
    counted = 0

    def step(new: DataFrame | None, batch: int, ended: bool = False) -> bool:
        """Handle the complete windows; True if the run has all its windows."""
        nonlocal counted
        left = None if num_windows is None else num_windows - counted
        posts = waiting.posts if new is None else waiting.posts.unionByName(new)
        posts = tag_arrival_windows(posts).drop("window_end").withColumn("window_start", F.unix_seconds("window_start"))
        starts = posts.select("window_start").where(F.col("window_start") > waiting.last["window"]).distinct().orderBy("window_start")
        known = [r[0] for r in (starts if left is None else starts.limit(left + 1)).collect()]
        taken = (known if ended else known[:-1])[:left]
        upto = taken[-1] if taken else waiting.last["window"]
        ready = F.col("window_start") <= upto
        number = waiting.last["step"]
        if taken or (ended and not posts.where(ready).isEmpty()):
            number += 1
            handle(posts.where(ready).drop("window_start"), number)
            posts = posts.where(~ready)
        elif new is None:
            return False
        waiting.replace(posts.drop("window_start"), number, batch, upto)
        counted += len(taken)
        return counted == num_windows

    def take(new: DataFrame, batch: int) -> bool:
        return batch > waiting.last["batch"] and step(new, batch)

    if step(None, waiting.last["batch"]):
        return counted
    batches = run_batches(stream, take, f"{checkpoint}/source", num_batches, trigger, timeout)
    live = timeout is not None or "availableNow" not in (trigger or {"availableNow": True})
    if counted != num_windows and batches != num_batches and not live:
        step(None, waiting.last["batch"], ended=True)
    return counted


class _Waiting:
    """Posts of windows that aren't complete, and how far the job has come."""

    def __init__(self, stream: DataFrame, checkpoint: str):
        self.spark, self.schema, self.root = stream.sparkSession, stream.schema, checkpoint
        self.last = self._newest() or Row(turn=-1, step=-1, batch=-1, window=-(1 << 62))

    def _newest(self) -> Row | None:
        try:
            return self.spark.read.schema(_STATE).parquet(f"{self.root}/steps/of=*").orderBy(F.desc("turn")).first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    @property
    def posts(self) -> DataFrame:
        if self.last["turn"] < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/waiting/of={self.last['turn'] % 2}")

    def replace(self, posts: DataFrame, step: int, batch: int, window: int) -> None:
        """Keep ``posts`` from now on. The small table of steps is written last: it makes the change count."""
        turn = self.last["turn"] + 1
        posts.write.mode("overwrite").parquet(f"{self.root}/waiting/of={turn % 2}")
        last = self.spark.createDataFrame([(turn, step, batch, window)], _STATE)
        last.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/steps/of={turn % 2}")
        self.last = Row(turn=turn, step=step, batch=batch, window=window)
