"""Edge-case tests for analytics, billing and audit jobs against hand-computed results. All homes are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    DAY,
    HUB,
    MORNING_TS,
    location,
    make_mapping,
    make_reading,
    rows,
    tariffs,
    write_inputs,
)
from wattledger.jobs import JOBS

HOUR, A_DAY = 3_600, 86_400
# Local midnight after `MORNING_TS`, and the first occurrence of 01:30 Pacific time on 2019-11-03 (DST fall-back).
MIDNIGHT_TS = MORNING_TS + 16 * HOUR
FIRST_AMBIGUOUS_0130_TS = 1_572_769_800


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, readings=(), *columns: str, **tables) -> list[tuple]:
        defaults = {
            "hub_locations": [location()],
            "sensor_mappings": [make_mapping()],
            "electricity_rates": tariffs(),
        }
        result = rows(
            JOBS[name](
                spark,
                write_inputs(tmp_path, hub_readings=readings, **defaults | tables),
            ),
            *columns,
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result
        ]

    return run_job


def test_appliance_run_spans_midnight_and_ends_on_off_reading_or_long_gap(run):
    on_ts = [
        MIDNIGHT_TS - 60,
        MIDNIGHT_TS + 5_340,
        MIDNIGHT_TS + 10_741,
        MIDNIGHT_TS + 10_900,
    ]
    readings = [
        *(make_reading(ts, 0.02) for ts in on_ts),
        make_reading(MIDNIGHT_TS + 10_800, 0.019),
    ]
    assert run("appliance_runs", readings, "start_ts", "end_ts", "readings", "kwh") == [
        (on_ts[0], on_ts[1], 2, 0.04),
        (on_ts[2], on_ts[2], 1, 0.02),
        (on_ts[3], on_ts[3], 1, 0.02),
    ]


def test_reporting_gap_must_exceed_two_hours(run):
    readings = [
        make_reading(MIDNIGHT_TS + offset) for offset in (-3_600, 3_600, 3_600, 10_801)
    ]
    assert run("reporting_gaps", readings) == [
        (HUB, MIDNIGHT_TS + 3_600, MIDNIGHT_TS + 10_801, 7_201)
    ]


def test_monthly_bills_round_total_half_up_and_use_local_months(run):
    new_year = 1_577_865_600
    rates = (
        tariffs(1.0, range(12), type="off-peak")
        + tariffs(1.0, range(12, 24))
        + tariffs(1.0, year=2020, month=1, type=None)
    )
    readings = [
        make_reading(MORNING_TS, 0.25),
        make_reading(new_year - 1, 0.25),
        make_reading(new_year, 0.4999),
    ]
    assert run("monthly_bills", readings, electricity_rates=rates) == [
        (
            HUB,
            "2019-12",
            2,
            0.5,
            Decimal("0.25"),
            0,
            Decimal("0.25"),
            0,
            Decimal("0.01"),
        ),
        (HUB, "2020-01", 1, 0.4999, 0, 0, 0, Decimal("0.4999"), 0),
    ]


def test_cost_ledger_stays_chronological_across_dst_fall_back(run):
    readings = [
        make_reading(FIRST_AMBIGUOUS_0130_TS, 1.0, 2.0),
        make_reading(FIRST_AMBIGUOUS_0130_TS + 2_400, 4.0),
    ]
    columns = "position", "local_ts", "device", "running_cents"
    actual = run("cost_ledger", readings, *columns, electricity_rates=tariffs(month=11))
    assert [
        (position, local_ts[11:16], *rest) for position, local_ts, *rest in actual
    ] == [
        (1, "01:30", "Kettle", 10),
        (2, "01:30", None, 30),
        (3, "01:10", "Kettle", 70),
    ]


def test_top_devices_break_ties_by_name_and_include_unmapped_sensors_in_total(run):
    mappings = [
        make_mapping(f"s_0{slot}", name)
        for slot, name in enumerate(["b", "a", "Z", "c", "c"], start=1)
    ]
    readings = [make_reading(MORNING_TS, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0)]
    actual = run(
        "top_devices_per_hub",
        readings,
        "position",
        "device",
        "cost_cents",
        "share",
        sensor_mappings=mappings,
    )
    assert actual == [(1, "c", 20, 0.2), (2, "Z", 10, 0.1), (3, "a", 10, 0.1)]


def test_only_peak_energy_is_shifted_to_the_cheapest_hour(run):
    rates = (
        tariffs(10.0, [8])
        + tariffs(-1.0, [9], type="off-peak")
        + tariffs(-5.0, [9], month=11)
    )
    readings = [make_reading(MORNING_TS, 2.0), make_reading(MORNING_TS + HOUR, 7.0)]
    assert run("load_shift_savings", readings, electricity_rates=rates) == [
        (HUB, "Kettle", 2.0, 20, -2, 22)
    ]


def test_flat_rate_is_revenue_neutral(run):
    readings = [
        make_reading(MORNING_TS, 1.0, loc_id="a"),
        make_reading(MORNING_TS + HOUR, 3.0, loc_id="b"),
    ]
    tables = {
        "hub_locations": [location("a"), location("b")],
        "electricity_rates": tariffs(10.0, [8]) + tariffs(2.0, [9]),
    }
    actual = run(
        "flat_rate_comparison",
        readings,
        "loc_id",
        "hourly_cents",
        "flat_rate",
        "flat_cents",
        **tables,
    )
    assert actual == [("a", 10, 4.0, 4.0), ("b", 6, 4.0, 12.0)]


def test_mapping_history_skips_unchanged_versions_and_breaks_ties(run):
    versions = [("A", 1), ("A", 2), ("B", 3), (None, 3), ("A", 4), ("C", None)]
    mappings = [
        make_mapping(description=name, last_modified=modified_ts)
        for name, modified_ts in versions
    ]
    actual = run(
        "mapping_history",
        (),
        "version",
        "description",
        "valid_from",
        "valid_to",
        sensor_mappings=mappings,
    )
    assert actual == [(1, "A", 1, 3), (2, "B", 3, 4), (3, "A", 4, None)]


def test_as_of_join_treats_mapping_start_as_inclusive(run):
    mappings = [
        make_mapping(description="Old", last_modified=MORNING_TS),
        make_mapping(description="New", last_modified=MORNING_TS + A_DAY),
    ]
    readings = [
        make_reading(MORNING_TS - 1, 1.0),
        make_reading(MORNING_TS, 2.0),
        make_reading(MORNING_TS + A_DAY - 1, 4.0),
        make_reading(MORNING_TS + A_DAY, 8.0),
    ]
    actual = run(
        "energy_by_device_as_of",
        readings,
        "device",
        "value_count",
        "kwh",
        sensor_mappings=mappings,
    )
    assert actual == [("New", 1, 8.0), ("Old", 2, 6.0), (None, 1, 1.0)]


def test_rolling_window_spans_seven_calendar_days(run):
    readings = [
        make_reading(MORNING_TS + day * A_DAY, kwh)
        for day, kwh in ((0, 1.0), (6, 2.0), (7, 4.0))
    ]
    actual = run(
        "rolling_energy", readings, "kwh", "week_kwh", "week_days", "week_ago_kwh"
    )
    assert actual == [(1.0, 1.0, 1, None), (2.0, 3.0, 2, None), (4.0, 6.0, 2, 1.0)]


def test_spike_must_exceed_twice_the_baseline(run):
    readings = [
        make_reading(MORNING_TS + day * A_DAY, kwh)
        for day, kwh in ((0, 1.0), (5, 2.0), (6, 3.0))
    ]
    actual = run(
        "smooth_daily_energy", readings, "kwh", "expected_kwh", "level_kwh", "is_spike"
    )
    assert actual == [
        (1.0, None, 1.0, False),
        (2.0, 1.0, 1.3, False),
        (3.0, 1.3, 1.81, True),
    ]


def test_resampling_interpolates_gaps_of_at_most_six_hours(run):
    readings = [
        make_reading(MORNING_TS + hour * HOUR + 59, kwh)
        for hour, kwh in ((0, 0.0), (7, 7.0), (15, 1.0))
    ]
    filled = [
        (MORNING_TS + hour * HOUR, float(hour), 0 < hour < 7) for hour in range(8)
    ]
    assert run("resample_hourly", readings, "hour_start", "kwh", "filled") == [
        *filled,
        (MORNING_TS + 15 * HOUR, 1.0, False),
    ]


def test_repeated_dst_hour_is_merged_and_peak_ties_use_earliest_hour(run):
    readings = [
        make_reading(FIRST_AMBIGUOUS_0130_TS + hours * HOUR, kwh)
        for hours, kwh in ((0, 1.0), (1, 2.0), (2, 3.0))
    ]
    assert run("daily_peak_demand", readings) == [
        ("or", date(2019, 11, 3), 1, 3.0, 1, 6.0, round(1 / 12, 9))
    ]
    assert run("hourly_load_profile", readings) == [
        ("or", True, hour, 1, 3.0, 3.0, 3.0) for hour in (1, 2)
    ]


def test_standby_load_is_tenth_percentile_of_power(run):
    readings = [
        make_reading(MIDNIGHT_TS + (step - 5) * HOUR, step / 1000) for step in range(12)
    ]
    assert run("standby_load", readings) == [(HUB, "s_01", "Kettle", 11, 2.0, 17.52)]


def test_flags_power_only_above_125_percent_of_rating(run):
    readings = [
        make_reading(MORNING_TS + offset, kwh)
        for offset, kwh in ((0, 9.0), (3_600, 1.25), (10_800, 2.6), (18_001, 9.0))
    ]
    assert run("over_rated_power", readings) == [
        (HUB, "s_01", "Kettle", 1000, 2, 1, 1300.0, MORNING_TS + 10_800)
    ]


def test_tied_peers_share_a_rank(run):
    kwh_by_hub = {"a": 1.0, "b": 3.0, "c": 3.0, "d": 2.0}
    readings = [
        make_reading(MORNING_TS, kwh, loc_id=hub) for hub, kwh in kwh_by_hub.items()
    ]
    homes = [location(hub, postcode=97001) for hub in kwh_by_hub]
    actual = run(
        "peer_comparison",
        readings,
        "loc_id",
        "peer_count",
        "peer_median",
        "usage_rank",
        hub_locations=homes,
    )
    assert actual == [
        ("a", 4, 2.5, 4),
        ("b", 4, 2.5, 1),
        ("c", 4, 2.5, 1),
        ("d", 4, 2.5, 3),
    ]


def test_audit_reports_multiple_issues_per_mapping(run):
    mappings = [
        make_mapping(),
        make_mapping(),
        make_mapping("s_11", state="wa"),
        make_mapping("s_02", ""),
        make_mapping(loc_id="nobody"),
    ]
    assert run("audit_mappings", sensor_mappings=mappings) == [
        (HUB, "mapped_twice", 2, ["s_01"]),
        (HUB, "no_description", 1, ["s_02"]),
        (HUB, "shared_description", 3, ["s_01", "s_11"]),
        (HUB, "unknown_sensor", 1, ["s_11"]),
        (HUB, "wrong_state", 1, ["s_11"]),
        ("nobody", "unknown_hub", 1, ["s_01"]),
    ]


def test_tariff_coverage_reports_status_for_each_hour_with_readings(run):
    rates = (
        tariffs(1.0, [9, 10, 11])
        + tariffs(1.0, [10])
        + tariffs(2.0, [11])
        + tariffs(float("nan"), [8])
    )
    readings = [make_reading(MORNING_TS + hour * HOUR) for hour in range(4)]
    actual = run(
        "audit_tariff_coverage", readings, "hour", "status", electricity_rates=rates
    )
    assert dict(actual) == {8: "missing", 9: "ok", 10: "repeated", 11: "conflict"}


def test_audit_detects_overbilling_from_tariff_fan_out_and_duplicate_readings(run):
    rates = [rate for month in (10, 11, 12) for rate in tariffs(month=month)]
    assert run(
        "audit_repeated_billing",
        [make_reading(MORNING_TS, 1.0)] * 2,
        electricity_rates=rates,
    ) == [(HUB, 6, 1, 60, 10, 50)]


def test_unpriced_audit_assigns_first_matching_reason(run):
    readings = [
        make_reading(MORNING_TS, 1.0, 2.0),
        make_reading(MORNING_TS + HOUR, 4.0),
        make_reading(5, 8.0, dt=DAY),
        make_reading(loc_id="nobody"),
    ]
    assert run(
        "audit_unpriced_readings",
        readings,
        "reason",
        "value_count",
        "kwh",
        electricity_rates=tariffs(hours=[8]),
    ) == [
        ("bad_time", 10, 8.0),
        ("no_location", 10, 0.0),
        ("no_mapping", 18, 2.0),
        ("no_tariff", 1, 4.0),
        ("priced", 1, 1.0),
    ]


def test_location_validation_at_boundary_values(run):
    valid_fields = {"postcode": 10_000, "lon": -180.0, "lat": 90.0, "region": "OR"}
    homes = [
        location(**valid_fields),
        location(**valid_fields | {"id": "other"}),
        location(HUB.upper(), tz="PST", postcode=9_999, lon=0.0, lat=0.0),
    ]
    expected = {
        "bad_hash": 1,
        "bad_position": 1,
        "bad_postcode": 1,
        "bad_zone": 1,
        "conflict": 2,
        "region_mismatch": 0,
    }
    assert (
        dict(run("validate_locations", (), "rule", "failed", hub_locations=homes))
        == expected
    )
