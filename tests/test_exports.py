"""Raw export readers: session JSON in its three shapes and wide telemetry CSVs.
All rows are made up for the tests."""

import json
import os

from chargeflow.operators import ingest
from chargeflow.sources import exports


def test_session_json_array_envelope_and_lines(spark, scratch):
    recs = [{"sessionID": 7, "stationID": "A-1", "connectionTime": "2024-05-01T10:00:00Z",
             "disconnectTime": None, "kWhDelivered": 4.5},
            {"sessionID": "8", "connectionTime": "Wed, 01 May 2024 11:00:00 GMT", "kWhDelivered": None}]
    folder = os.path.join(scratch, "json")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump(recs, f, indent=2)
    with open(os.path.join(folder, "b.json"), "w") as f:
        json.dump({"sessions": recs[:1]}, f)
    with open(os.path.join(folder, "d.json"), "w") as f:
        json.dump({"sessions": []}, f)
    lines = os.path.join(scratch, "lines")
    os.makedirs(lines)
    with open(os.path.join(lines, "c.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in recs))
    raw = exports.read_session_json(spark, folder, site_id="s")
    assert raw.count() == 3
    assert exports.read_session_json(spark, lines, site_id="s", lines=True).count() == 2
    clean = {r.session_id: r for r in ingest.clean_sessions(raw).collect()}
    assert clean["7"].station_id == "A-1" and clean["8"].station_id == "unknown" and clean["8"].kwh == 0.0
    assert clean["8"].hour_of_day == 11


def test_session_json_round_trip(spark, scratch):
    raw = spark.createDataFrame([("1", "s", "A", "2024-05-01T10:00:00Z", None, 1.0)],
                                "session_id string, site_id string, station_id string, connection_time string, "
                                "disconnect_time string, kwh_delivered double")
    clean = ingest.clean_sessions(raw)
    path = exports.write_session_json(clean, os.path.join(scratch, "out"))
    exports.write_session_json(clean.limit(0), path)  # existing output stays untouched
    back = spark.read.schema(clean.schema).json(path).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in clean.collect()]


def test_wide_telemetry_csv(spark, scratch):
    folder = os.path.join(scratch, "tele")
    os.makedirs(folder)
    with open(os.path.join(folder, "occupancy.csv"), "w") as f:
        f.write("timestamp,101,102\n1,3,\n2,4,5\n")
    with open(os.path.join(folder, "volume.csv"), "w") as f:
        f.write("stamp,101,102\n1,1.5,2.5\n2,,3.0\n")
    with open(os.path.join(folder, "time.csv"), "w") as f:
        f.write("year,month,day,hour,minute,second\n2022,9,1,0,0,0\n2022,9,1,0,5,0\n")
    with open(os.path.join(folder, "information.csv"), "w") as f:
        f.write("num,grid,count,fast_count,slow_count,area,lon,la,CBD,dynamic_pricing\n"
                "0,101,10,2,8,0.5,114.1,22.5,1,0\n1,102,0,0,0,0.2,114.2,22.6,0,1\n")
    tables = exports.read_telemetry_csv(spark, folder, site_id="s")
    readings = {(r.zone_id, r.tick): (r.occupancy, r.volume) for r in tables["zone_readings"].collect()}
    assert readings == {(101, 1): (3.0, 1.5), (102, 1): (None, 2.5), (101, 2): (4.0, None), (102, 2): (5.0, 3.0)}
    assert [r.tick for r in tables["tick_clock"].orderBy("tick").collect()] == [1, 2]
    zones = {r.zone_id: r.charger_count for r in tables["zone_info"].collect()}
    assert zones == {101: 10, 102: 0}
    current = ingest.current_readings(tables["zone_readings"], tables["tick_clock"], tables["zone_info"])
    assert current.count() == 4


def test_unreadable_exports_leave_a_row(spark, scratch):
    # made-up exports: one cut short, one line without an id
    with open(os.path.join(scratch, "cut.json"), "w") as f:
        f.write('{"sessions": [{"sessionID": "1", "stationID": ')
    assert [r.session_id for r in exports.read_session_json(spark, scratch).collect()] == [None]
    lines = os.path.join(scratch, "lines")
    os.makedirs(lines)
    with open(os.path.join(lines, "a.json"), "w") as f:
        f.write('{"stationID": "A"}\n{"sessionID": "2"}\n')
    assert exports.read_session_json(spark, lines, lines=True).count() == 2


def test_exports_may_start_with_line_breaks(spark, scratch):
    for name, text in {"a": '\n\t[{"sessionID": "1"}, {"sessionID": "2"}]\n', "b": '\ufeff\r\n{"sessions": [{"sessionID": "3"}]}'}.items():
        with open(os.path.join(scratch, f"{name}.json"), "w") as f:
            f.write(text)
    assert sorted(r.session_id for r in exports.read_session_json(spark, scratch).collect()) == ["1", "2", "3"]


def test_a_large_export_is_read_by_many_tasks(spark, scratch):
    records = [{"sessionID": str(k), "stationID": f"ST-{k % 7}", "connectionTime": "2024-05-01T10:00:00Z", "kWhDelivered": k / 4}
               for k in range(20_000)]
    text = json.dumps({"sessions": records}, indent=1)
    with open(os.path.join(scratch, "whole.json"), "w") as f:
        f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        raw = exports.read_session_json(spark, os.path.join(scratch, "whole.json"))
        assert raw.rdd.getNumPartitions() > 5
        assert sorted(int(r.session_id) for r in raw.collect()) == list(range(20_000))
        with open(os.path.join(scratch, "cut.json"), "w") as f:
            f.write(text[:len(text) // 2])  # cut short on its way
        cut = [r.session_id for r in exports.read_session_json(spark, os.path.join(scratch, "cut.json")).collect()]
        assert cut.count(None) == 1 and len(cut) > 9_000 and set(cut) - {None} == {str(k) for k in range(len(cut) - 1)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_records_that_hold_braces(spark, scratch):
    # made up: a nested object, braces within text, and other members beside the sessions
    documents = {"a": [{"sessionID": "1", "userInputs": [{"miles": 5}]}, {"sessionID": "2"}],
                 "b": {"sessions": [{"sessionID": "3", "stationID": "A}{1"}]}, "c": [{"sessionID": "4"}],
                 "d": {"count": 1, "sessions": [{"sessionID": "5"}]}, "e": [], "f": {"sessions": []}}
    for name, document in documents.items():
        with open(os.path.join(scratch, f"{name}.json"), "w") as f:
            json.dump(document, f)
    got = {r.session_id: r.station_id for r in exports.read_session_json(spark, scratch).collect()}
    assert got == {"1": None, "2": None, "3": "A}{1", "4": None, "5": None}
