"""Parsing raw behaviour lines; every line is either loaded or rejected once."""

from eventide.sources.behavior_log import behavior_line_rejects, parse_behavior_lines

# Made-up log lines, including the malformed shapes a raw feed delivers.
LINES = [
    (1, "1,10,7,pv,1511658000"),
    (2, "﻿1,10,7,pv,1511658000"),
    (3, "1,10,7,pv,1511658000\r"),
    (4, "1 , 10 , 7 , pv , 1511658000"),
    (5, ""),
    (6, "1,10,7"),
    (7, "1,x10,7,pv,1511658000"),
    (8, "1,10,7,pv,1511658000000"),
    (9, "user_id,item_id,category_id,behavior,timestamp"),
    (10, "1,10,7,PV,1511658000"),
    (11, "1,10,7,pv,1511658000,web,extra"),
    (12, "1,10,99999999999,pv,1511658000"),
    (13, "+1,10,-7,pv ,1511658000"),
    (14, "1,10,7,pv,999999999"),
    (15, "1,10,7,pv,4102444800"),
    (16, "1,10,7,,4102444799"),
]


def frame(spark):
    return spark.createDataFrame(LINES, "line_no bigint, value string")


def test_valid_lines(spark):
    got = {r.line_no: r for r in parse_behavior_lines(frame(spark)).collect()}
    assert sorted(got) == [1, 10, 11, 13, 16]
    assert got[13].user_id == 1 and got[13].category_id == -7 and got[13].behavior == "pv "
    assert got[10].behavior == "PV"
    assert got[11].epoch_s == 1511658000
    assert str(got[1].ts) == "2017-11-26 01:00:00"


def test_rejects_carry_the_first_failing_reason(spark):
    got = {r.line_no: r.reason for r in behavior_line_rejects(frame(spark)).collect()}
    assert got == {2: "bad_number", 3: "bad_number", 4: "bad_number", 5: "too_few_fields",
                   6: "too_few_fields", 7: "bad_number", 8: "time_out_of_range", 9: "bad_number",
                   12: "bad_number", 14: "time_out_of_range", 15: "time_out_of_range"}


def test_every_line_is_loaded_or_rejected_once(spark, tables_root):
    lines = spark.read.parquet(f"{tables_root}/odd/behavior_lines.parquet")
    ok = parse_behavior_lines(lines).select("line_no")
    bad = behavior_line_rejects(lines).select("line_no")
    assert ok.count() + bad.count() == lines.count()
    assert ok.union(bad).distinct().count() == lines.count()
