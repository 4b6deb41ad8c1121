"""Tests for ingesting raw hub and supplier files from disk. The malformed inputs are synthetic."""

from __future__ import annotations

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.builders import frame, make_lines, rows, write_files, write_inputs
from wattledger.operators import json_shape
from wattledger.operators.json_shape import JsonShape, extract_typed_fields
from wattledger.plans.ingest.evolution import convert_with_new_columns
from wattledger.plans.ingest.registration import (
    count_records,
    declare_raw_tables,
    read_raw_table,
)
from wattledger.schemas import RAW_LOCATIONS, RAW_RATES, RAW_USAGE
from wattledger.sources.catalog import describe_table, list_partitions
from wattledger.sources.landing import land_csv_lines, land_documents
from wattledger.sources.raw import parse_json_objects, read_xml


def make_tariff_xml(*rates: object, state: str = "or") -> str:
    body = "".join(
        f"<row><state>{state}</state><to>03:59:59</to><rate>{rate}</rate></row>"
        for rate in rates
    )
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<root>{body}</root>\n'


def test_declare_raw_tables_registers_spec_and_is_idempotent(
    spark, lake, folder, tmp_path
):
    write_files(
        tmp_path,
        {"state=or/a.csv": "lon,lat\n1,2\n\n3,4\n", "state=wa/b.csv": "lon,lat\n"},
    )
    (table_name,) = declare_raw_tables(lake, {"locations": folder})
    assert declare_raw_tables(lake, {"locations": folder}) == [table_name]
    spec, location = describe_table(spark, table_name)
    assert (spec, location.uri) == (RAW_LOCATIONS, folder.uri)
    assert rows(count_records(spark, table_name)) == [("state=or", 2), ("state=wa", 0)]
    assert rows(spark.table(table_name), "lon", "state") == [(1.0, "or"), (3.0, "or")]


def test_every_json_line_counts_as_one_record(spark, lake, folder, tmp_path):
    write_files(tmp_path, {"dt=2019-12-21/a.json": "[{},{},{}]\n[]\n\t\n  \n\n{}"})
    assert rows(count_records(spark, lake.declare(RAW_USAGE, folder))) == [
        ("dt=2019-12-21", 4)
    ]


def test_large_csv_is_split_into_part_files_with_headers(spark, lake, folder, tmp_path):
    csv_lines = make_lines(["lon,lat", *(f"{i},0" for i in range(25_000))], state="or")
    land_csv_lines(frame(spark, "location_lines", csv_lines), "state", folder)
    assert len(list(tmp_path.glob("state=or/part-*"))) == 3
    landed_df = read_raw_table(spark, lake.declare(RAW_LOCATIONS, folder))
    assert landed_df.agg(count("*"), F.sum("lon")).first() == (
        25_000,
        sum(range(25_000)),
    )


@pytest.mark.parametrize(
    ("name", "error"), [("../outside.xml", ValueError), ("known.xml", FileExistsError)]
)
def test_land_documents_rejects_path_traversal_and_overwrites(
    spark, folder, tmp_path, name, error
):
    write_files(tmp_path, {"raw/known.xml": "first"})
    with pytest.raises(error):
        land_documents(
            frame(spark, "rate_files", [{"file_path": name, "body": "second"}]),
            folder / "raw",
        )
    assert [path.read_text() for path in tmp_path.rglob("*.xml")] == ["first"]


def test_only_well_formed_xml_produces_rows(folder, tmp_path):
    row = "<row><rate>1</rate></row>"
    well_formed = {"plain": f"<root>{row}</root>"}
    well_formed |= {
        "marked": f"\ufeff<?xml version='1.0'?><!-- x --><r a='1'>{row}</r >\n<!-- y -->"
    }
    well_formed |= {
        "bare": "<root/>",
        "sub/deep": "<root><row/><row><rate><![CDATA[2]]></rate></row></root>",
    }
    malformed = {
        "cut": f"<root>{row}",
        "twice": well_formed["plain"] * 2,
        "junk": well_formed["plain"] + "x",
        "text": "hello",
    }
    malformed |= {"crossed": f"<root>{row}<row><to></rate></row></root>"}
    malformed |= {"entity": "<root><row><to>a & b</to></row></root>"}
    well_formed |= {
        "comment": f"<root><!-- </root> -->{row}</root>",
        "nested": f"<root><root>x</root>{row}</root>",
    }
    well_formed |= {
        "quoted": f"<!DOCTYPE root [<!ELEMENT root ANY>]><root><note><![CDATA[</root>]]></note>{row}</root>"
    }
    malformed |= {
        "before": "x" + well_formed["plain"],
        "after": well_formed["plain"] + "<more/>",
        "open": well_formed["plain"] + "<!--",
    }
    write_files(tmp_path, well_formed | malformed)
    parsed = {row.file_path: row for row in read_xml(folder, RAW_RATES).collect()}
    assert {name for name, row in parsed.items() if row.well_formed} == set(well_formed)
    assert all(parsed[name].rows is None for name in malformed)
    assert [tariff.rate for tariff in parsed["sub/deep"].rows] == [None, 2.0]
    assert all(
        [tariff.rate for tariff in parsed[name].rows] == [1.0]
        for name in ("comment", "nested", "quoted")
    )


def test_conversion_preserves_new_fields_in_all_formats(spark, tmp_path):
    usage = [
        '{"ts":1,"fw":"a","rssi":-1,"data":{"s_11":2},"TS":true,"line":{"x":1},"nil":null}',
        '{"ts":"bad","only":1}',
    ]
    usage += ['{"ts":2,"fw":7,"rssi":-2.5,"data":{"s_01":1,"s_11":2}}']
    data_dir = write_inputs(
        tmp_path,
        usage_lines=make_lines(usage, dt=date(2019, 12, 21))
        + make_lines(["{}"], "older", dt=date(2019, 12, 20)),
        mapping_lines=make_lines(['{"watts":5}'], state="or"),
        location_lines=make_lines(
            ["header" + ",h" * 20, '1,2,,"a,b,c",,,,,,,,,,extra,', "3"], state="or"
        ),
        rate_files=[
            {
                "file_path": "a.xml",
                "body": "<r><row><note> n </note><void/></row><row><rate>1</rate></row></r>",
            },
            {"file_path": "cut.xml", "body": "<r><row><lost>1</lost></row>"},
        ],
    )
    actual = rows(convert_with_new_columns(spark, data_dir))
    assert [row for row in actual if row[1] != "dt=2019-12-20"] == [
        ("locations", "state=or", "col14", "string", 2, 1, 1, None),
        ("rates", "", "note", "string", 2, 1, 1, None),
        ("usage", "dt=2019-12-21", "TS", "boolean", 2, 1, 1, None),
        ("usage", "dt=2019-12-21", "data.s_11", "bigint", 2, 2, 1, 4.0),
        ("usage", "dt=2019-12-21", "fw", "string", 2, 2, 2, None),
        ("usage", "dt=2019-12-21", "line", "string", 2, 1, 1, None),
        ("usage", "dt=2019-12-21", "rssi", "double", 2, 2, 2, -3.5),
    ]
    assert [row[4:] for row in actual if row[1] == "dt=2019-12-20"] == [
        (1, 0, 0, None)
    ] * 5


def test_schema_inference_rejects_too_many_distinct_keys(spark, monkeypatch):
    monkeypatch.setattr(json_shape, "MAX_FIELDS", 5)
    records = parse_json_objects(
        frame(spark, "mapping_lines", make_lines(f'{{"id{i}":1}}' for i in range(9)))
    )
    with pytest.raises(ValueError, match="over 5 different fields"):
        JsonShape.of(records)


def test_mixed_type_fields_become_structs_without_data_loss(spark):
    json_lines = [
        '{"v":1,"same":1}',
        '{"v":"1","same":2}',
        '{"v":1.0}',
        '{"v":[1]}',
        '{"v":null,"SAME":true}',
    ]
    records = parse_json_objects(frame(spark, "mapping_lines", make_lines(json_lines)))
    typed_df = extract_typed_fields(
        records, JsonShape.of(records, nested=False), "line_no"
    )
    assert (
        dict(typed_df.dtypes)["v"]
        == "struct<long:bigint,double:double,string:string,array:string>"
    )
    assert rows(typed_df, "line_no", "same", "SAME_", "v") == [
        (1, 1, None, (1, None, None, None)),
        (2, 2, None, (None, None, "1", None)),
        (3, None, None, (None, 1.0, None, None)),
        (4, None, None, (None, None, None, "[1]")),
        (5, None, True, None),
    ]


def deliver(raw_dir, batch_id: int) -> None:
    """Add a file to each raw directory, in a new partition where applicable. Batch 2 includes malformed data."""
    malformed_line, state = ("", "or") if batch_id == 1 else ("\ncut {", "wa")
    files = {
        f"usage/dt=2019-12-2{batch_id}/{batch_id}.json": f'{{"ts":{batch_id}}}{malformed_line}',
        f"mappings/state={state}/{batch_id}.json": f'{{"watts":{batch_id}}}{malformed_line}',
        f"locations/state={state}/{batch_id}.csv": f"lon,lat\n{batch_id},0",
        f"rates/{batch_id}.xml": make_tariff_xml(batch_id, state=state),
    }
    write_files(
        raw_dir, files | ({"rates/cut.xml": "<root><row>"} if malformed_line else {})
    )
