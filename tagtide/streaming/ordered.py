"""Streaming jobs that must process rows in time order, regardless of how the files are written and batched."""

import math
from abc import abstractmethod
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tagtide.sources.folders import Folder
from tagtide.sources.stores import AppendTable
from tagtide.streaming.job import StreamJob

ROWS_PER_BATCH = 100_000_000
_BEFORE_ALL, _AFTER_ALL = -(2**62), 2**62


@dataclass(frozen=True)
class _BatchPlan:
    """Plan for processing the inbox batches from ``inbox_start`` (inclusive) to ``inbox_stop`` (exclusive).

    Batch ``first_batch + i`` covers the rows after ``bounds[i]`` up to and including ``bounds[i + 1]``.
    ``newest_before`` is the latest poll time across all earlier plans, and ``newest`` includes this plan.
    All times are in microseconds.
    """

    inbox_start: int
    inbox_stop: int
    first_batch: int
    bounds: list[int]
    newest_before: int
    newest: int
    has_late_rows: bool

    @property
    def inbox(self) -> range:
        return range(self.inbox_start, self.inbox_stop)

    @property
    def batches(self) -> range:
        return range(self.first_batch, self.first_batch + len(self.bounds) - 1)


class OrderedJob(StreamJob):
    """Stages incoming rows in an ``inbox`` table, then processes them in ascending ranges of ``time_col``.

    Each range has about ``rows_per_batch`` rows, and rows with the same timestamp stay together. The range
    bounds are persisted before processing starts, so a restarted job resumes with the same ranges.

    A post that arrives after later polls have been processed can no longer be handled in order. It is
    processed with the next range, where a cursor may already have passed it, and recorded in ``late``.
    """

    def __init__(
        self, folder: Folder, schema: str, time_col: Column, rows_per_batch: int
    ):
        super().__init__(folder)
        self._time = time_col
        self._rows_per_batch = rows_per_batch
        self._is_live = False
        # Spark writes timestamps without statistics, so the range filters use a numeric column.
        self.inbox = AppendTable(
            folder / "inbox",
            f"{schema}, arrival bigint, row_no bigint",
            sort_by="arrival",
        )
        self.late = AppendTable(folder / "late", schema)

    @abstractmethod
    def process_range(self, df: DataFrame, batch_id: int, is_processed: Column) -> None:
        """Process one time range. ``is_processed`` is true for the numbered inbox rows of all earlier ranges."""

    def has_other_work(self) -> bool:
        """Return whether the job needs to run a batch even when no rows are pending."""
        return False

    def to_store(self, df: DataFrame) -> DataFrame:
        """Transform a micro-batch before it is written to the inbox."""
        return df

    def process(self, df: DataFrame, batch_id: int) -> None:
        sorted_df = (
            self.to_store(df)
            .withColumn("arrival", unix_micros(self._time))
            .sortWithinPartitions("arrival")
        )
        self.inbox.append(
            sorted_df.withColumn("row_no", monotonically_increasing_id()), batch_id
        )
        if self._is_live:
            self._work_off()

    def drain(self, stream: DataFrame) -> None:
        self._is_live = False
        super().drain(stream)
        self._work_off()

    def start(self, stream: DataFrame, trigger_seconds: float = 0) -> StreamingQuery:
        """Process the backlog in time order, then consume the stream until stopped."""
        self.drain(stream)
        self._is_live = True
        return super().start(stream, trigger_seconds)

    def _work_off(self) -> None:
        plans_dir = self.folder / "plans"
        if plans_dir.versions():
            last_plan = _BatchPlan(**plans_dir.latest_version().read_settings())
            self._carry_out(last_plan)
        else:
            last_plan = _BatchPlan(
                0, 0, 0, [_AFTER_ALL], _BEFORE_ALL, _BEFORE_ALL, False
            )
        pending = range(last_plan.inbox_stop, self.inbox.next_batch())
        if pending or self.has_other_work():
            plan = self._plan(pending, last_plan)
            plans_dir.add_version(lambda version: version.write_settings(asdict(plan)))
            self._carry_out(plan)

    def _plan(self, pending: range, last_plan: _BatchPlan) -> _BatchPlan:
        df = self.inbox.read_numbered(list(pending))
        poll_ts = unix_micros("polled_at")
        aggs = (
            count("*"),
            greatest(F.max(poll_ts), lit(last_plan.newest)),
            count_if(poll_ts < last_plan.newest),
        )
        n_rows, max_ts, n_late = df.agg(*aggs).first()
        n_ranges = math.ceil(n_rows / self._rows_per_batch)
        split_points = []
        if n_ranges > 1:
            quantiles = [i / n_ranges for i in range(1, n_ranges)]
            split_points = df.agg(
                array_distinct(percentile_approx("arrival", quantiles, 100 * n_ranges))
            ).first()[0]
        bounds = [_BEFORE_ALL, *split_points, _AFTER_ALL]
        return _BatchPlan(
            pending.start,
            pending.stop,
            last_plan.batches.stop,
            bounds,
            last_plan.newest,
            max_ts,
            n_late > 0,
        )

    def _carry_out(self, plan: _BatchPlan) -> None:
        for batch_id, start, stop in zip(plan.batches, plan.bounds, plan.bounds[1:]):
            done_marker = self.folder / "done" / f"batch={batch_id}"
            if done_marker.exists():
                continue
            df = self.inbox.read_numbered(list(plan.inbox)).drop("batch", "part")
            if plan.has_late_rows and batch_id == plan.first_batch:
                self.late.append(
                    df.filter(unix_micros("polled_at") < plan.newest_before), batch_id
                )
            arrival = col("arrival")
            inbox_batch = col("batch")
            is_processed = (inbox_batch < plan.inbox_start) | (
                inbox_batch < plan.inbox_stop
            ) & (arrival <= start)
            self.process_range(
                df.filter((arrival > start) & (arrival <= stop)), batch_id, is_processed
            )
            done_marker.create()
