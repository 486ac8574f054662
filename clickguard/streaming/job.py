"""Streaming job runner that combines a stream, its checkpoint and a micro-batch handler."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickguard.operators.sizing import fitting_state_store
from clickguard.storage.folders import FolderManager
from clickguard.storage.tables import Load, empty_dataframe
from clickguard.storage.workspace import cached, scratch_space


@dataclass(frozen=True)
class MicroBatch:
    """Micro-batch metadata. ``final`` marks the end of the input, and a replayed batch has the same ``load``."""

    load: Load
    final: bool = False


@dataclass(frozen=True)
class StreamJob:
    """Calls ``on_step`` for each micro-batch of ``stream``. Reusing a ``checkpoint`` resumes the previous run.

    Streams that use Spark's state store must set ``output_mode``. ``from_state`` converts the state store's rows into
    the final batch, which is otherwise empty. Set ``large_state`` if the state grows with the backlog.
    """

    stream: DataFrame
    checkpoint: str
    on_step: Callable[[DataFrame, MicroBatch], object]
    output_mode: str | None = None
    from_state: Callable[[DataFrame], DataFrame] | None = None
    large_state: bool = False

    @property
    def location(self) -> str:
        """The checkpoint subfolder that Spark manages and cleans up."""
        return f"{self.checkpoint}/stream"

    def state(self) -> DataFrame:
        """Read Spark's state store as of the last batch."""
        return self.stream.sparkSession.read.format("statestore").load(self.location)

    def _take(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        with scratch_space():
            self.on_step(batch_df, batch)

    def start(self, every_seconds: int | None = None) -> StreamingQuery:
        """Start the query with a trigger interval of ``every_seconds``. If unset, process available input and stop."""
        may_replay_state = bool(self.output_mode) and FolderManager(
            self.stream.sparkSession, self.location
        ).has("")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_replay_state
            # The query ID is tied to the checkpoint, so a fresh start is never mistaken for a replay.
            batch = MicroBatch(
                Load(
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                    batch_id,
                )
            )
            with ExitStack() as stack:
                if may_replay_state:
                    # Sinks skip a replayed batch, so force evaluation to update the state store.
                    stack.enter_context(cached(batch_df)).count()
                    may_replay_state = False
                self._take(batch_df, batch)

        trigger = (
            {"processingTime": f"{every_seconds} seconds"}
            if every_seconds
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.outputMode(
            self.output_mode or "append"
        ).trigger(**trigger)
        with fitting_state_store(self.stream.sparkSession, self.large_state):
            return (
                writer.foreachBatch(process_batch)
                .option("checkpointLocation", self.location)
                .start()
            )

    def catch_up(self) -> StreamingQuery:
        """Process all available input, keeping any open state for the next run."""
        return catch_up_concurrently(self)[0]

    def run_to_end(self) -> None:
        """Process all available input, then treat the stream as ended and flush any open state."""
        has_checkpoint = FolderManager(self.stream.sparkSession, self.location).has("")
        query = self.catch_up()
        if self.from_state and (
            has_checkpoint
            or any(progress.stateOperators for progress in query.recentProgress)
        ):
            final_df = self.from_state(self.state())
        else:
            final_df = empty_dataframe(self.stream.sparkSession, self.stream.schema)
        self._take(final_df, MicroBatch(Load(f"{query.id}-end"), final=True))


def catch_up_concurrently(
    *jobs: StreamJob, every_seconds: int | None = None
) -> list[StreamingQuery]:
    """Run several jobs concurrently on their available input. If one fails, all are stopped.

    With ``every_seconds``, they use a processing-time trigger, as services do, and are stopped once idle.
    """
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(every_seconds))
            stack.callback(queries[-1].stop)
        for query in queries:
            if every_seconds:
                query.processAllAvailable()
            else:
                query.awaitTermination()
    return queries
