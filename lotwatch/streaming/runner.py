"""Shared runner for streaming jobs.

Each job stores its checkpoint, result table and any state tables in one folder, and resumes from it
on restart. Spark replays an interrupted micro-batch with the same batch ID, and table writes are
idempotent per batch ID, so each row is applied exactly once.

No job sets a watermark, because records can arrive years late and none may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotwatch.session import passing_tables
from lotwatch.sources.store import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A stream of changes and the function that merges each micro-batch into ``result``."""

    changes: DataFrame
    merge: Callable[[DataFrame, int], None]
    result: KeyedTable
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            self._take_batch
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.result.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with passing_tables(batch_df.sparkSession):
            self.merge(batch_df, batch_id)
