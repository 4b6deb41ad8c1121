"""Tests that a backlog is split by arrival time regardless of file order and completed steps are not reprocessed."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql.functions import col, collect_set, explode, lit, sort_array

from tests.builders import MORNING_TS, frame, make_reading
from tests.compare import assert_same_rows, run_sql
from wattledger.crosscheck import statement
from wattledger.sources.inputs import Inputs
from wattledger.streaming.arrivals import BudgetAlerts, LateReadings
from wattledger.streaming.backlog import ArrivalOrderedJob, assign_step


class ArrivalRecorder(ArrivalOrderedJob):
    """Test job that records the arrival times of the rows in each step."""

    def __init__(self, folder, step_rows):
        super().__init__(folder, step_rows)
        self.steps = {}

    def take_step(self, df, step, latest_arrival):
        self.steps[step] = sorted(row.landed_at for row in df.collect()), latest_arrival
        return {}

    def result(self):
        return self.steps


def make_landed_readings(spark, times):
    return frame(
        spark,
        "hub_readings",
        [make_reading(MORNING_TS + i, landed_at=time) for i, time in enumerate(times)],
    )


def test_assign_step_buckets_by_time_and_spreads_boundary_values_across_adjacent_steps(
    spark,
):
    times = spark.range(12).select(
        "id", explode(lit([None, 0, 1, 2, 5, 6, 9, 10])).alias("time")
    )
    steps = times.groupBy("time").agg(
        sort_array(collect_set(assign_step(col("time"), col("id"), [1, 5, 5, 9])))
    )
    assert dict(steps.collect()) == {
        None: [0],
        0: [0],
        1: [0, 1],
        2: [1],
        5: [1, 2, 3],
        6: [3],
        9: [3, 4],
        10: [4],
    }


def test_steps_are_ordered_and_bounded_with_skewed_arrival_times(spark, folder):
    times = [*range(400, 0, -1), *[150] * 400]
    job = ArrivalRecorder(folder, step_rows=100)
    for batch_id, batch in enumerate([times, [], [400, 401]]):
        job.commit(make_landed_readings(spark, batch), batch_id)
    assert list(job.steps) == list(range(10))
    assert [time for arrivals, _ in job.steps.values() for time in arrivals] == sorted(
        [*times, 400, 401]
    )
    assert max(len(arrivals) for arrivals, _ in job.steps.values()) <= 200
    for (arrivals, latest_arrival), (next_arrivals, _) in pairwise(job.steps.values()):
        assert (
            max(arrivals, default=latest_arrival)
            <= latest_arrival
            <= min(next_arrivals, default=latest_arrival)
        )


def test_batch_replay_is_idempotent(spark, folder):
    first = ArrivalRecorder(folder, step_rows=2)
    second = ArrivalRecorder(folder, step_rows=1)
    for job in (first, second):
        job.commit(make_landed_readings(spark, [1, 2, 3, 4]), 0)
    second.commit(make_landed_readings(spark, [5]), 1)
    assert list(first.steps) == [0, 1] and second.steps == {2: ([5], 5)}


@pytest.mark.parametrize(
    "make, name",
    [(BudgetAlerts, "stream_budget_alerts"), (LateReadings, "stream_late_readings")],
)
def test_backlog_resumes_from_failed_step(spark, folder, hostile_dir, make, name):
    inputs = Inputs(spark, hostile_dir)
    attempted_steps = []

    class FailOnceJob(make):
        def take_step(self, df, step, latest_arrival):
            commit_metadata = super().take_step(df, step, latest_arrival)
            attempted_steps.append(step)
            if attempted_steps == [0, 1]:
                raise RuntimeError("stopped before the note")
            return commit_metadata

    with pytest.raises(Exception, match="stopped before the note"):
        FailOnceJob(folder, step_rows=inputs.readings.count() // 4 + 1).catch_up(
            inputs.stream("hub_readings")
        )
    (job := FailOnceJob(folder)).catch_up(inputs.stream("hub_readings"))
    if make is BudgetAlerts:
        job.flush()
    assert attempted_steps == [0, 1, 1, 2, 3]
    assert_same_rows(job.result(), run_sql(statement(name), hostile_dir))
