"""Inputs that once gave wrong answers; all are invented for these tests."""

import base64

from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.functions.dates import created_ts_expr
from supportlens.functions.mime import mime_raw
from supportlens.functions.replies import with_parsed_reply
from supportlens.operators.calendar import calendar_candidates
from supportlens.plans.dashboard import _readable_log
from supportlens.plans.ticket_queries import product_catalogue
from supportlens.sources.tables import read_table


def test_a_sixtieth_second_is_no_time(spark):
    df = spark.createDataFrame([("07/01/2024 10:00:60",), ("2024-01-07 23:59:60",), ("07/01/2024 10:00:59",)], "c string")
    assert [r[0] is None for r in df.select(created_ts_expr("c")).collect()] == [True, True, False]


def test_text_after_a_reply_object_is_a_parse_error(spark):
    replies = ['{"a":1}', '{"a":1}]', '{"a":1}] junk', '{"a":1},{"b":2}', "[1]", '{"a":1},0]', "{}"]
    df = with_parsed_reply(spark.createDataFrame([(r,) for r in replies], "reply string"))
    assert [r._is_object for r in df.collect()] == [True, False, False, False, False, False, True]


def test_line_breaks_in_recipients_add_no_header(spark):
    df = spark.createDataFrame([("a@b.example\r\nBcc: c@d.example", "s", "b")], "r string, s string, b string")
    message = base64.urlsafe_b64decode(df.select(mime_raw("r", "s", "b")).first()[0]).decode()
    assert not any(line.startswith("Bcc") for line in message.splitlines())


def test_parts_of_seconds_count_at_the_window_edge(spark):
    times = spark.sql("select 'd' doc_id, timestamp_ntz'2024-01-07 10:00:00.5' meeting_time")
    events = spark.sql("""select 1L event_id, 'primary' calendar_id, 'confirmed' status,
        timestamp_ntz'2024-01-07 12:00:00' start_time, timestamp_ntz'2024-01-07 12:30:00' end_time""")
    assert calendar_candidates(times, events).count() == 1


def test_an_absent_catalogue_is_empty(spark, scratch):
    assert product_catalogue(spark, scratch).select(F.count("*")).first()[0] == 0


def test_an_unreadable_meeting_log_is_empty_for_the_dashboard(spark, scratch):
    with open(f"{scratch}/meeting_log.parquet", "w") as file:
        file.write("this is no Parquet file, on purpose")
    log = _readable_log(read_table(spark, scratch, "meeting_log"))
    assert log.count() == 0 and log.schema == schemas.TABLES["meeting_log"]
