"""CSV files whose headers differ, written by the tests."""

import csv
import random

import pytest
from pyspark.errors import AnalysisException

from sessioncast.sources.csv_events import read_csv_events, read_csv_texts
from sessioncast.sources.tables import EVENT_COLUMNS, MissingColumnsError

EVENT = {
    "session_id": "0012", "timestamp_utc": "2024-03-01T04:55:32.000001Z", "event_index": "1", "session_length": "2",
    "user_action": "view", "category": "a, \"b\"\nc", "brand": " Née ", "channel": "web", "device_type": "", "region": "NA",
    "traffic_source": "null", "product_id": "7", "time_spent_sec": "1.5", "price": "0", "is_conversion": "0",
}


def write(path, columns, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(columns)
        writer.writerows([row.get(c, "more") for c in columns] for row in rows)


def test_each_file_has_its_own_order(spark, tmp_path):
    shuffled = random.Random(3)
    for number in range(6):
        columns = [*EVENT_COLUMNS, "note", "empty, or not"][: 15 + number % 3]
        shuffled.shuffle(columns)
        write(tmp_path / f"part {number % 5}+{number}.csv", columns, [EVENT | {"session_id": f"s{number}", "event_index": str(i)} for i in (2, 1)])
    (tmp_path / "nothing.csv").touch()
    rows = read_csv_events(spark, str(tmp_path)).collect()
    assert [(r.session_id, r.event_index) for r in rows] == [(f"s{n}", i) for n in range(6) for i in (1, 2)]
    for r in rows:
        assert (r.category, r.brand, r.product_id, r.price, r.time_spent_sec) == ("a, \"b\"\nc", " Née ", "7", 0.0, 1.5)
        assert r.region is r.traffic_source is r.device_type is None


def test_files_of_one_order(spark, tmp_path):
    for number in range(3):
        write(tmp_path / f"{number}.csv", EVENT_COLUMNS, [EVENT] * number)
    frame = read_csv_events(spark, str(tmp_path))
    assert frame.columns == EVENT_COLUMNS and frame.count() == 3


def test_missing_column_and_path(spark, tmp_path):
    write(tmp_path / "good.csv", EVENT_COLUMNS, [EVENT])
    write(tmp_path / "short.csv", EVENT_COLUMNS[:-2], [EVENT])
    with pytest.raises(MissingColumnsError, match="short.csv is missing columns: price, is_conversion"):
        read_csv_events(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="not-there"):
        read_csv_events(spark, str(tmp_path / "not-there"))


def test_repeated_names_and_mark_at_the_start(spark, tmp_path):
    (tmp_path / "a.csv").write_text("﻿x,y,x\n1,2,3\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text('"y","x"\n5,4\n', encoding="utf-8")
    assert sorted(map(tuple, read_csv_texts(spark, str(tmp_path), ["x", "y"]).collect())) == [("1", "2"), ("4", "5")]


def test_large_files_are_divided_unless_fields_span_lines(spark, tmp_path):
    plain = EVENT | {"category": "a, \"b\""}
    for name, event in (("plain", plain), ("spanning", EVENT)):
        (tmp_path / name).mkdir()
        write(tmp_path / name / "a.csv", EVENT_COLUMNS, [event | {"event_index": str(i)} for i in range(500)])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for name, divided in (("plain", True), ("spanning", False)):
            texts = read_csv_texts(spark, str(tmp_path / name), EVENT_COLUMNS)
            assert (texts.rdd.getNumPartitions() > 1) == divided
            assert sorted(int(r.event_index) for r in texts.collect()) == list(range(500))
            assert {r.category for r in texts.collect()} == {(plain if divided else EVENT)["category"]}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
