"""Figures that a running stream reports for each of its micro-batches."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener

from eventlens.streaming.common import run

Report = Callable[[int, dict], None]


class _Listener(StreamingQueryListener):
    def __init__(self, name: str, report: Report):
        self.name, self.report = name, report
        self.query, self.ended = None, threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.query = event.runId

    def onQueryProgress(self, event) -> None:
        figures = event.progress.observedMetrics.get(self.name)
        if figures is not None:
            self.report(event.progress.batchId, figures.asDict())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.query:
            self.ended.set()


def run_reporting(rows: DataFrame, figures: list[Column], report: Report, writer: Callable[[DataFrame], DataStreamWriter], checkpoint: str,
                  patience: float = 60.0) -> None:
    """Run ``writer(rows)`` and call ``report`` with the number of each micro-batch and its ``figures``.

    The figures are aggregates that Spark takes while the batch runs, so the input is not read again. A batch that
    failed and is repeated reports once, when it succeeds. Reports come a little after their batch; at the end this
    waits for the last of them, up to ``patience`` seconds.
    """
    listener = _Listener(f"report-{uuid.uuid4().hex}", report)
    streams = rows.sparkSession.streams
    streams.addListener(listener)
    try:
        run(writer(rows.observe(listener.name, *figures)), checkpoint, listener.name)
        listener.ended.wait(patience)
    finally:
        streams.removeListener(listener)
