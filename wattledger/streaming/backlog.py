"""Streaming jobs that require rows in arrival order and process a backlog in steps of bounded size.

Spark can only split a backlog at file boundaries, in modification-time order. This module splits a
large batch at the quantiles of `landed_at` instead, so its files may overlap and come in any order.
Each step is committed separately, so completed steps survive a restart.
"""

from __future__ import annotations

import json
import math
from abc import abstractmethod
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, pmod, when

from wattledger.session import scratch_space
from wattledger.sinks.tables import write_parquet
from wattledger.storage import VersionedDocument, SharedPath
from wattledger.streaming.job import StreamJob

STEP_ROWS = 1 << 30

# The error of each approximate boundary is at most 1 / _BOUNDARY_PRECISION of a step.
_BOUNDARY_PRECISION = 20


def assign_step(
    time: Column, salt: Column, boundaries: Sequence[int], first_step: int = 0
) -> Column:
    """Map `time` to a step number, starting at `first_step`, by binary search over ascending `boundaries`.

    Rows on a boundary are distributed by `salt` across all adjacent steps. A heavily skewed timestamp
    appears as a repeated boundary, and so spans several steps. Nulls sort first.
    """
    if not boundaries:
        return lit(first_step)
    pivot = boundaries[len(boundaries) // 2]
    left = bisect_left(boundaries, pivot)
    right = bisect_right(boundaries, pivot)
    return (
        when(
            time > pivot,
            assign_step(time, salt, boundaries[right:], first_step + right),
        )
        .when(time == pivot, first_step + left + pmod(salt, lit(right - left + 1)))
        .otherwise(assign_step(time, salt, boundaries[:left], first_step))
    )


class ArrivalOrderedJob(StreamJob):
    """A job that processes rows in `landed_at` order, in steps of about `step_rows` that may split a delivery.

    Steps are numbered from 0 across all batches, and each one records its progress. A batch with
    rows that landed before the end of an earlier batch raises a `ValueError`.
    """

    def __init__(self, folder: SharedPath, step_rows: int = STEP_ROWS):
        if step_rows < 1:
            raise ValueError("a step needs at least one row")
        super().__init__(folder)
        self.step_rows = step_rows

    @abstractmethod
    def take_step(self, df: DataFrame, step: int, max_landed_at: int | None) -> dict:
        """Commit one step idempotently and return the progress metadata for the next step.

        This step and earlier ones contain every row that landed before `max_landed_at`, and none after it.
        """

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        first_step, ends = self._plan(batch, batch_id)
        pending = [
            (step, end)
            for step, end in enumerate(ends, first_step)
            if not self._note(step).is_published()
        ]
        if not pending:
            return
        if len(ends) == 1:
            self._work_off(batch, *pending[0])
            return
        with_step = batch.withColumn(
            "step",
            assign_step(
                col("landed_at"), F.hash(*batch.columns), ends[:-1], first_step
            ),
        )
        with scratch_space(self.spark, "backlog") as folder:
            write_parquet(
                with_step.filter(col("step") >= pending[0][0]),
                folder,
                ("step",),
                rebalance=False,
            )
            staged = self.spark.read.schema(with_step.schema).parquet(str(folder))
            for step, end in pending:
                self._work_off(
                    staged.filter(col("step") == step).drop("step"), step, end
                )

    def note_of(self, step: int) -> dict:
        return json.loads((self._note(step) / "note").read_text()) if step >= 0 else {}

    def _note(self, step: int) -> SharedPath:
        return self.folder / "notes" / str(step)

    def _work_off(self, df: DataFrame, step: int, max_landed_at: int | None) -> None:
        progress = json.dumps(
            {"newest": max_landed_at, **self.take_step(df, step, max_landed_at)}
        )
        self._note(step).publish(
            lambda staging: (staging / "note").write_text(progress)
        )

    def _plan(self, batch: DataFrame, batch_id: int) -> tuple[int, list[int | None]]:
        """Return a batch's first step number and the `landed_at` upper bound of each of its steps.

        Approximate quantiles are nondeterministic, so the plan is persisted before any step runs.
        """
        plan_doc, prev_doc = (
            VersionedDocument(self.folder / "plans" / str(i))
            for i in (batch_id, batch_id - 1)
        )
        if (plan := plan_doc.read()) is None:
            first_step = (
                prev_plan["first"] + len(prev_plan["ends"])
                if (prev_plan := prev_doc.read())
                else batch_id
            )
            plan_doc.write(
                plan := {
                    "first": first_step,
                    "ends": self._ends(
                        batch, self.note_of(first_step - 1).get("newest")
                    ),
                }
            )
        return plan["first"], plan["ends"]

    def _ends(self, batch: DataFrame, high_watermark: int | None) -> list[int | None]:
        count, earliest, latest = batch.agg(
            F.count("landed_at"), F.min("landed_at"), F.max("landed_at")
        ).first()
        if count == 0:
            return [high_watermark]
        if high_watermark is not None and earliest < high_watermark:
            raise ValueError(
                f"rows that landed at {earliest} came after rows that landed at {high_watermark}"
            )
        if (num_steps := math.ceil(count / self.step_rows)) == 1:
            return [latest]
        quantiles = [i / num_steps for i in range(1, num_steps)]
        return [
            *batch.agg(
                percentile_approx(
                    "landed_at", quantiles, _BOUNDARY_PRECISION * num_steps
                )
            ).first()[0],
            latest,
        ]
