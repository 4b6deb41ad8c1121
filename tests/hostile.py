"""A small synthetic dataset that covers the edge cases of every rule.

Values are sampled from short lists so that ties, duplicates and conflicts are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import (
    MORNING_TS,
    PACIFIC,
    make_lines,
    location,
    make_mapping,
    make_reading,
    tariffs,
    write_inputs,
)
from wattledger.schemas import SENSORS

HUBS = [
    "0012345678901234",
    "00000000000000a1",
    "00000000000000A1",
    "00000000000000a1 ",
    "it's/a=hub%20",
    "",
]
HUBS += [f"{number:016x}" for number in range(0xB0, 0xB8)]

_ZONES = [PACIFIC, PACIFIC, "America/New_York", "Asia/Kathmandu", "Pacific/Kiritimati"]
_ZONES += ["EST", "PST", "+02:00", "", None]
_DEVICES = [
    "Clothes Washer",
    "Clothes Washer",
    "clothes washer",
    "Kettle",
    " Kettle",
    "\uff21",
    "\U0001f525",
    "",
    None,
]
_VALUES = [
    None,
    0.0,
    -0.0,
    0.00005,
    0.019,
    0.02,
    0.25,
    0.25,
    1.5,
    7.0,
    100.0,
    100.5,
    -0.3,
    6553.5,
]
_GAPS = [1, 59, 60, 300, 900, 900, 3600, 3600, 5400, 5401, 7200, 7201, 25_200, 28_800]
_DST_END_TS = 1_572_771_600
_NEW_YEAR_TS = 1_577_836_800


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for hub in [*HUBS, None, "unknown"]:
        timestamps = [_DST_END_TS + offset for offset in (-3600, -1800, 0, 1800)] + [
            MORNING_TS + 2700,
            MORNING_TS + 4500,
        ]
        for ts in (MORNING_TS - 2 * 86_400, _NEW_YEAR_TS - 40_000):
            timestamps += [ts := ts + rng.choice(_GAPS) for _ in range(45)]
        for ts in [
            *timestamps,
            None,
            0,
            -5,
            946_684_799,
            946_684_800,
            4_102_444_799,
            4_102_444_800,
            MORNING_TS * 1000,
        ]:
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                row = make_reading(
                    ts, *rng.choices(_VALUES, k=len(SENSORS)), loc_id=hub
                )
                row["landed_at"] = row["landed_at"] // 3600 * 3600 + rng.choice(
                    [0, 3600, 3600, 3600, 90_000, 400_000]
                )
                row["dt"] = min(row["dt"], date(2020, 1, 9)) + timedelta(
                    days=rng.choice([0] * 9 + [1])
                )
                rows += [
                    row | {"data": None} if rng.random() < 0.02 else row
                ] * rng.choice([1] * 9 + [2])
    return rows


def _generate_locations(rng: random.Random) -> list[dict]:
    coordinates = [
        (-122.0, 45.0),
        (-122.0, 45.0),
        (-122.0005, 45.0),
        (-122.004, 45.001),
    ]
    coordinates += [(0.0, 0.0), (0.0, 51.0), (-0.0, 51.0)]
    coordinates += [
        (180.0, 10.0),
        (-179.9995, 10.0),
        (10.0, 90.0),
        (-170.0, 89.9995),
        (45.0, -122.0),
        (None, 45.0),
    ]
    rows = []
    for hub in [*HUBS, *HUBS[::2], None, *(f"quiet{number}" for number in range(60))]:
        lon, lat = rng.choice(coordinates)
        row = location(
            hub,
            lon=lon,
            lat=lat,
            number=rng.choice(
                ["12", " 7 ", "+3", "12A", "1.0", "99999999999", "\u0663", "", None]
            ),
            region=rng.choice(["OR", "or", "CA", None]),
            postcode=rng.choice([97201, 97201, 97202, 6901, -1234, 972011234, None]),
            id=rng.choice(
                [None, "", hub, *(f"address{number}" for number in range(40))]
            ),
            state=rng.choice(["or"] * 5 + ["ca", "hi"]),
            tz=rng.choice(_ZONES),
            landed_at=rng.choice([1, 2]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows + [location(hub, postcode=97201, landed_at=3) for hub in HUBS[:7]]


def _generate_mappings(rng: random.Random) -> list[dict]:
    modified_times = [
        None,
        1,
        1,
        2,
        MORNING_TS - 86_400,
        MORNING_TS - 86_399,
        MORNING_TS + 2700,
        _NEW_YEAR_TS,
    ]
    return [
        make_mapping(
            sensor,
            rng.choice(_DEVICES),
            loc_id=hub,
            location=rng.choice(["Kitchen", "Kitchen", "Loft", None]),
            watts=rng.choice([1000, 1000, 5, 0, -1, None]),
            last_modified=rng.choice(modified_times),
            state=rng.choice(["or"] * 6 + ["ca"]),
        )
        for hub in [*HUBS[:-1], None, "unknown"]
        for sensor in [*SENSORS, "s_11", "S_03", None]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 6]))
    ]


def _generate_rates(rng: random.Random) -> list[dict]:
    rows = []
    for state in ("or", "ca", None):
        for year, month in ((2019, 11), (2019, 12), (2019, 13), (2020, 1), (None, 12)):
            for row in tariffs(state=state, year=year, month=month):
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    overrides = {
                        "rate": rng.choice(
                            [4.209, 7.232, 12.623, 12.623, 0.0, -0.412, None]
                        )
                    }
                    overrides |= {
                        "type": rng.choice(
                            ["peak", "peak", "partial-peak", "off-peak", "PEAK", None]
                        )
                    }
                    rows.append(row | overrides | {"landed_at": rng.choice([1, 2])})
    return rows + [
        tariffs(-9.0)[0] | {"to_time": text}
        for text in ("7:59:59", "24:59:59", "", None)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    dates = ["2019-12-20", "2019-12-21", "2019-12-22", "2020-01-01"] * 3
    dates += [
        "0001-01-01",
        "9999-12-31",
        "2019-11-31",
        "2019-12-1",
        " 2019-12-21",
        "12/21/2019",
        "",
        None,
    ]
    return [
        {
            "request_id": request_id,
            "loc_id": rng.choice([*HUBS, None, "unknown"]),
            "date_from": rng.choice(dates),
            "date_to": rng.choice(dates),
            "requested_at": MORNING_TS + rng.choice([-604_800, -86_400, -1, 0, 3600]),
        }
        for request_id in range(120)
    ]


def _generate_usage_lines(readings: list[dict]) -> list[dict]:
    lines = [
        json.dumps({name: row[name] for name in ("loc_id", "ts", "data")})
        for row in readings[::9]
    ]
    lines += [
        '{"loc_id":"new","ts":1576944000,"data":{"s_01":1,"s_02":2e-1,"s_11":0.5,"extra":{"on":true}},"fw":"3"}'
    ]
    lines += [
        '{"loc_id":5}',
        '{"ts":"1"}',
        '{"ts":1.0}',
        '{"ts":9223372036854775808}',
        '{"data":[]}',
        '{"data":""}',
    ]
    lines += [
        '{"data":{"s_01":"NaN"}}',
        '{"data":{"s_01":true}}',
        '{"TS":"other"}',
        '{"never":null}',
        "{}",
        " {} ",
    ]
    lines += ['{"fw":"9","ts":15', '{"fw":"9"} and more', '{"fw":"9"}{"fw":"9"}']
    lines += ["{'ts':1}", "null", "7", "", "  ", "no"]
    lines += ["[1,2]", '[{"ts":1}]']
    initial = make_lines(
        lines, "dt=2019-12-21/a.json", dt=date(2019, 12, 21), landed_at=MORNING_TS
    )
    late = make_lines(
        lines[:20],
        "dt=2019-12-22/b.json",
        dt=date(2019, 12, 22),
        landed_at=_NEW_YEAR_TS,
    )
    return (
        initial
        + late
        + make_lines(
            ["", " "],
            "dt=2019-12-23/c.json",
            dt=date(2019, 12, 23),
            landed_at=_NEW_YEAR_TS,
        )
    )


def _generate_location_lines() -> list[dict]:
    lines = [
        f"-122.5,45.5,1,Elm,,Town,,OR,06193,address1,{hub},{PACIFIC}" for hub in HUBS
    ]
    lines += [
        '1e1,.5,2,"Old ""Kiln"", Rear", Flat \\ 2 ,"",,,+7,,new1,UTC,extra',
        "word,NaN,,,,,,,06193-0417,,new2",
    ]
    lines += ["1d,1.5.1,,,,,,,2147483648,,new3", "", "   ", "#1,2", ",,,"]
    rows = make_lines(["LON,LAT", *lines], "state=or/a.csv", state="or", landed_at=3)
    rows += make_lines(["", *lines[:3]], "state=wa/b.csv", state="wa", landed_at=4)
    return rows + make_lines(["only a header"], "state=hi/c.csv", state="hi")


def _generate_mapping_lines(mappings: list[dict]) -> list[dict]:
    lines = [
        json.dumps({name: value for name, value in row.items() if name != "state"})
        for row in mappings
    ]
    lines += [
        '{"watts":"7"}',
        '{"watts":1.0}',
        '{"watts":1e2}',
        '{"watts":2147483648}',
        '{"watts":true}',
        '{"id":1}',
    ]
    lines += ['{"watts":9223372036854775808}', '{"last_modified":"2019-06-26"}']
    lines += ['{"serial":null,"a.b c":0,"ID":"","Watts":3}']
    return make_lines([*lines, '{"watts":5', ""], "state=or/a.json", state="or")


def _generate_rate_files() -> list[dict]:
    def make_row(hour: int, rate: str, state: str = "<state>or</state>") -> str:
        return f"<row><rate>{rate}</rate>{state}<year>2019</year><month>x</month><to> {hour:02d}:59:59 </to></row>"

    full_day = "".join(make_row(hour, "7.232") for hour in range(24))
    edge_cases = (
        make_row(1, "n/a")
        + make_row(2, "")
        + make_row(3, " 1.5 ")
        + make_row(4, "NaN", "")
        + f"<!-- {make_row(5, '9')} -->"
    )
    bodies = {
        "a.xml": f"<root>{full_day}</root>",
        "b +%.xml": f"<root>\n{edge_cases}\n</root>\n",
        "cut.xml": f"<root>{full_day}",
    }
    bodies |= {
        "empty.xml": "<root></root>",
        "junk.xml": f"<root>{full_day}</root>junk",
        "text.xml": "no",
    }
    arrival_times = [1, 1_590_000_000] * 3
    files = zip(bodies, arrival_times, strict=True)
    return [
        {"file_path": name, "body": bodies[name], "landed_at": landed_at}
        for name, landed_at in files
    ]


def write_adversarial_inputs(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    mappings = _generate_mappings(rng)
    rng.shuffle(readings)
    return write_inputs(
        folder,
        hub_readings=readings,
        hub_locations=_generate_locations(rng),
        sensor_mappings=mappings,
        electricity_rates=_generate_rates(rng),
        pricing_requests=_generate_requests(rng),
        usage_lines=_generate_usage_lines(readings),
        location_lines=_generate_location_lines(),
        mapping_lines=_generate_mapping_lines(mappings),
        rate_files=_generate_rate_files(),
    )
