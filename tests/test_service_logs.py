"""Raw service lines: typed tables, reasons of invalid lines, and the order ledger, on made-up lines."""

from eventide.plans import service_logs as jobs
from eventide.sinks.tables import read_latest

T = 1_772_409_600


def lines_table(spark, scratch, lines):
    path = f"{scratch}/lines"
    spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "entry_no bigint, log string, value string").write.parquet(path)
    return path


def test_each_log_gets_its_table_and_bad_lines_a_reason(spark, scratch):
    path = lines_table(spark, scratch, [
        ("ad_click", f"1,7,North,,{T}"), ("login", f"2,192.0.2.1,fail ,{T},more"), ("order", f"3,create,,{T}"), ("receipt", f"tx, card,{T}"),
        ("heartbeat", "x"), ("Order", f"3,pay,t,{T}"), ("order", "3,pay"), ("order", ""), ("login", f"x2,192.0.2.1,fail,{T}"), ("receipt", f"tx,card,{T}\r"),
        ("ad_click", f"1, 7,North,,{T}"), ("receipt", f"tx,card,{T}000"), ("order", f"99999999999999999999,pay,t,{T}"), ("receipt", f",,+{T}")])
    jobs.run_load_job(spark, path, f"{scratch}/out")
    rows = lambda name: sorted(map(tuple, jobs.loaded_log(spark, f"{scratch}/out", name).collect()))
    assert rows("ad_click") == [(0, 1, 7, "North", "", T)] and rows("login") == [(1, 2, "192.0.2.1", "fail ", T)]
    assert rows("order") == [(2, 3, "create", "", T)] and rows("receipt") == [(3, "tx", " card", T), (13, "", "", T)]
    assert [(r[0], r[3]) for r in rows("rejects")] == [
        (4, "unknown_log"), (5, "unknown_log"), (6, "too_few_fields"), (7, "too_few_fields"), (8, "bad_number"), (9, "bad_number"), (10, "bad_number"),
        (11, "time_out_of_range"), (12, "bad_number")]
    assert rows("rejects")[5][1:3] == ("receipt", f"tx,card,{T}\r")


def test_ledger_knows_five_states(spark, scratch):
    order = lambda *fields: ("order", ",".join(map(str, fields)))
    path = lines_table(spark, scratch, [
        order(1, "create", "", T), order(1, " PAY", "a", T + 900), ("receipt", f"a,card,{T + 9}"), ("receipt", f"a,card,{T + 5}"),
        order(2, "create", "", T), order(2, "pay", "b", T + 901), ("receipt", f"b,card,{T}"), order(3, "create", "", T), order(3, "refund", "z", T),
        order(4, "pay", "d", T), ("receipt", f"d,card,{T}"), order(5, "create", "", T), order(5, "pay", "", T + 1), ("receipt", f",card,{T}"),
        order(6, "create", "", T), order(6, "pay", "f", T + 1), order(6, "pay", "e", T + 1), ("receipt", f"f,card,{T}"),
        ("receipt", f"zz,wallet,{T}"), ("receipt", "bad"), ("login", "bad"), order(7, "look", "", T)])
    jobs.run_order_ledger_job(spark, path, f"{scratch}/out")
    got = {r.order_id: tuple(r)[1:] for r in read_latest(spark, f"{scratch}/out/ledger").collect()}
    assert got == {1: (T, T + 900, "a", T + 5, "settled"), 2: (T, T + 901, "b", T, "paid_late"), 3: (T, None, None, None, "unpaid"),
                   4: (None, T, "d", T, "never_created"), 5: (T, T + 1, "", None, "no_receipt"), 6: (T, T + 1, "e", None, "no_receipt")}
    assert sorted(r.tx_id for r in read_latest(spark, f"{scratch}/out/unmatched_receipts").collect()) == ["", "zz"]
    assert [(r.log, r.reason) for r in read_latest(spark, f"{scratch}/out/rejects").collect()] == [("receipt", "too_few_fields")]


def test_ad_report_counts_the_first_clicks_by_arrival(spark, scratch):
    clicks = [("ad_click", f"1,7,{province},x,{T + t}") for t, province in ((0, "A"), (5, " b"), (5, "A"), (5, "a"))] + [("ad_click", f"1,8,a,x,{T}")]
    jobs.run_ad_report_job(spark, lines_table(spark, scratch, clicks), f"{scratch}/out", cap=2)
    rows = read_latest(spark, f"{scratch}/out/provinces").collect()
    assert len(rows) == 24 and {(r.province, r.clicks) for r in rows} == {("a", 2), ("b", 1)}
    assert [(r.user_id, r.ad_id, r.clicks) for r in read_latest(spark, f"{scratch}/out/over_cap").collect()] == [(1, 7, 4)]
