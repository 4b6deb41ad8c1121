"""Tests for ad hoc reconciliation of a data lake opened by path alone. All input files are synthetic."""

from __future__ import annotations

import pytest

from tests.builders import rows
from wattledger.plans.quality.reconciliation import reconcile_lake, count_unmatched_rows

FILES = {
    "usage/dt=2019-12-21/a.json": '{"ts":1}\n{"ts":1}\n{"ts":"2"}\n{"ts":3} and more',
    "mappings/state=or/a.json": '{"watts":5}',
    "locations/state=or/blank.csv": "\n1,0\n2,0\n",
    "locations/state=or/tab.csv": "lon,lat\n\t\n  \n",
    "rates/a.xml": "<root><row><rate>1</rate></row></root>",
    "rates/cut.xml": "<root><row><rate>2</rate></row>",
}


def test_row_matching_is_one_to_one_and_null_safe(spark):
    source = spark.createDataFrame(
        [("a", None)] * 3 + [("a", "x"), (None, "x")], "key string, value string"
    )
    target = spark.createDataFrame(
        [("a", None), ("a", "X"), ("a", "x ")] + [(None, "x")] * 2, source.schema
    )
    assert rows(count_unmatched_rows(source, target, "key")) == [
        ("a", 4, 3, 3, 2),
        (None, 1, 2, 0, 1),
    ]
