"""Parsing of landed JSON lines: declared types, accepted forms and rejections."""

from __future__ import annotations

import datetime as dt

from gameledger.schemas import LOG_LINES
from gameledger.sources.json_lines import parse_lines, parse_purchase_lines, parse_register_lines

REG = "log_user_register/2020-05-01/collector-00.log"
PUR = "log_monetization_transaction/2020-05-01/collector-00.log"

# Invented log lines covering each accepted form and each kind of fault.
LINES = [
    (1, REG, 1, '{"user_id": "007", "datetime": "2020-05-01 10:00:00", "platform": " Android", "version": "1.10"}'),
    (2, REG, 2, '{"user_id": "u2", "datetime": "2020-05-01T10:00:00.123456Z", "session_token": "abc"}'),
    (3, REG, 3, '{"user_id": "u3", "datetime": 1588327200000, "app_name": "Caf\\u00e9"}'),
    (4, REG, 4, '{"user_id": 7, "datetime": "2020-05-01 10:00:00"}'),
    (5, REG, 5, '{"user_id": "u5", "datetime": "2020-05-01 10:00'),
    (6, REG, 6, "   "),
    (7, REG, 7, '{"user_id": "u7", "datetime": "01/05/2020 10:00:00"}'),
    (8, REG, 8, '{"user_id": "u8", "datetime": null, "platform": "windows_phone"}'),
    (9, REG, 9, '["not", "an", "object"]'),
    (10, REG, 10, '{"user_id": "u10", "datetime": "2020-02-30 10:00:00"}'),
    (11, PUR, 1, '{"order_transaction_id": "t1", "user_id": "u1", "game_basic_level": "12", "order_amount_gross": "4.99"}'),
    (12, PUR, 2, '{"order_transaction_id": "t2", "user_id": "u1", "game_basic_level": 40000}'),
    (13, PUR, 3, '{"order_transaction_id": "t3", "game_basic_level": 12.5}'),
    (14, PUR, 4, '{"order_transaction_id": "t4", "order_amount_gross": 1e2, "currency": "EUR"}'),
    (15, PUR, 5, '{"order_transaction_id": "t5", "order_amount_gross": "abc"}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, LOG_LINES)


def test_registration_lines(spark):
    rows = {r.line_id: r for r in parse_register_lines(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 8]
    assert rows[1].user_id == "007" and rows[1].version == "1.10" and rows[1].platform == " Android"
    assert rows[2].datetime == dt.datetime(2020, 5, 1, 10, 0, 0, 123456)
    assert rows[3].datetime == dt.datetime(2020, 5, 1, 10, 0, 0)
    assert rows[3].app_name == "Café"
    assert rows[8].datetime is None and rows[8].platform == "windows_phone"


def test_reasons(spark):
    reasons = {r.line_id: (r.blank, r.reason) for r in parse_lines(_lines(spark), "log_user_register").collect()}
    assert reasons[4] == (False, "type")
    assert reasons[5] == (False, "malformed")
    assert reasons[6] == (True, None)
    assert reasons[7] == (False, "type")
    assert reasons[8] == (False, "width")
    assert reasons[9] == (False, "malformed")
    assert reasons[10] == (False, "type")


def test_purchase_lines(spark):
    rows = {r.line_id: r for r in parse_purchase_lines(_lines(spark)).collect()}
    assert sorted(rows) == [11, 14]
    assert rows[11].game_basic_level == 12 and rows[11].order_amount_gross == 4.99
    assert rows[14].order_amount_gross == 100.0


def test_read_landed_files_numbers_lines_per_file(spark, tmp_path):
    import os

    from gameledger.sources.json_lines import read_landed_logs

    # Invented collector files with a blank line and a cut-off line.
    files = {
        "log_user_register/2020-05-01/collector-00.log": [LINES[0][3], "  ", LINES[4][3]],
        "log_user_register/2020-05-02/collector-01.log": [LINES[1][3]],
        "log_monetization_transaction/2020-05-01/collector-00.log": [LINES[10][3], LINES[13][3]],
    }
    for name, lines in files.items():
        path = tmp_path / "landed" / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
    got = read_landed_logs(spark, str(tmp_path / "landed")).collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == sorted(
        (name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)
    )
    assert len({r.line_id for r in got}) == len(got)
    parsed = parse_register_lines(read_landed_logs(spark, str(tmp_path / "landed")))
    assert sorted(r.user_id for r in parsed.collect()) == ["007", "u2"]


def test_read_landed_files_keeps_order_across_splits(spark, tmp_path):
    import os

    from gameledger.sources.json_lines import read_landed_logs

    # An invented collector file large enough to be cut into many splits.
    lines = [f'{{"user_id": "u{i}", "datetime": "2020-05-01 10:00:00"}}' for i in range(5000)]
    path = tmp_path / "landed" / "log_user_register" / "2020-05-01" / "collector-07.log"
    os.makedirs(path.parent, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_landed_logs(spark, str(tmp_path / "landed"))
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_only_one_whole_object_is_accepted(spark):
    # Invented lines with text behind the object, or a time with a line break at its end.
    bad = ['{"user_id":"a"} garbage', '{"user_id":"b"}{"user_id":"c"}', '{"user_id":"a"},{"user_id":"b"}',
           '{"user_id":"d"}, "v2": 1', '{"user_id":"e","datetime":"2020-05-01 10:00:00\\n"}']
    lines = spark.createDataFrame([(k, REG, k, x) for k, x in enumerate(bad)], LOG_LINES)
    assert parse_register_lines(lines).count() == 0
    assert {r.reason for r in parse_lines(lines, "log_user_register").collect()} == {"malformed", "type"}


def test_the_parsing_is_not_repeated_in_a_filter(spark, capsys):
    parse_purchase_lines(_lines(spark)).explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("parseJson") == 2  # the line in an array and in an object
