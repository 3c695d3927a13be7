from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterwell.functions import money, times
from meterwell.functions.job_groups import extract_launcher_ids
from meterwell.functions.log_formats import C_TIME, ISO, LOG4J, has_log_type, log_type
from meterwell.functions.strict_json import parse_strictly, scalar_members


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to strings and maps inputs to results."""

    def evaluate(column_fn, texts) -> dict:
        literals = F.array(*(F.lit(text).cast("string") for text in texts))
        df = spark.range(1).select(F.explode(literals).alias("text"))
        return dict(map(tuple, df.select("text", column_fn(F.col("text"))).collect()))

    return evaluate


def test_event_timestamps_require_milliseconds_and_timezone(apply):
    expected = {
        "1970-01-01T00:00:01.500Z": 1500,
        "1970-01-01T05:30:00.000+05:30": 0,
        "1969-12-31T23:59:59.999Z": -1,
        "1970-01-01T00:00:01Z": None,
        "1970-01-01T00:00:01.500": None,
        "1970-01-01T00:00:01.500Z\n": None,
        "1970-02-30T00:00:00.000Z": None,
        "1970-01-01T24:00:00.000Z": None,
        "": None,
        None: None,
    }
    assert apply(times.event_time_ms, expected) == expected


def test_spark_timestamps_require_gmt_suffix(apply):
    expected = {
        "1970-01-01T00:00:01.500GMT": 1500,
        "1970-01-01T00:00:01.500Z": None,
        "1500": None,
    }
    assert apply(times.spark_time_ms, expected) == expected


def test_rfc3339_fractional_seconds_are_truncated_to_milliseconds(apply):
    expected = {
        "1970-01-01T00:00:01.999999999Z": 1999,
        "1970-01-01T00:00:01-01:00": 3_601_000,
    }
    assert apply(times.rfc3339_ms, expected) == expected


def test_timestamps_in_session_timezone_dst_gap_are_preserved(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 5, 678_900)
    timestamp = F.expr(f"TIMESTAMP_NTZ '{dst_gap_time}'")
    epoch_ms = times.epoch_ms(timestamp)
    columns = [
        epoch_ms,
        times.utc_timestamp(epoch_ms),
        times.format_timestamp(epoch_ms),
    ]
    row = spark.range(1).select(*columns, times.epoch_hour(timestamp)).first()
    assert tuple(row) == (
        times.datetime_to_epoch_ms(dst_gap_time),
        dst_gap_time.replace(microsecond=678_000),
        "March 09, 2025 02:30:05",
        times.datetime_to_epoch_ms(dst_gap_time) // times.HOUR_MS,
    )


def test_datetime_to_epoch_ms_supports_timezone_aware_datetimes():
    assert (
        times.datetime_to_epoch_ms(
            datetime(1970, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
        )
        == 0
    )


def test_cost_arithmetic_preserves_twelve_decimal_places(spark):
    costs_df = spark.sql(
        f"SELECT CAST(1.000000000001 AS {money.COST_TYPE}) a, CAST(1 AS {money.COST_TYPE}) b"
    )
    row = costs_df.select(
        money.subtract_cost("a", "b"), money.multiply_cost("a", "3L")
    ).first()
    assert tuple(row) == (Decimal("0.000000000001"), Decimal("3.000000000003"))


def test_job_group_parsing_requires_full_match_of_known_format(apply):
    null_ids = (None,) * 5
    expected = {
        "7_8_job-12-run-034-action-5": (12, 34, None, None, None),
        "\t7_8_job-12-run-34-action-5 \n": (12, 34, None, None, None),
        "7_8_dlt-aB-01": (None, None, "aB-01", None, None),
        "aa#bb#cc": (None, None, "aa", "bb", "cc"),
        "7_8_job-12-run-99999999999999999999-action-5": null_ids,
        "7_8_job-12x-run-34-action-5": null_ids,
        "7_8_job-١٢-run-34-action-5": null_ids,
        "7_8_9_job-12-run-34-action-5": null_ids,
        " _8_job-12-run-34-action-5": null_ids,
        "7_8_dlt-": null_ids,
        "aa#bb#zz": null_ids,
        "": null_ids,
        None: null_ids,
    }
    assert (
        apply(lambda text: F.struct(*extract_launcher_ids(text).values()), expected)
        == expected
    )


def test_strict_json_parsing_never_returns_partial_results(apply):
    # The malformed inputs are synthetic test data.
    invalid = [
        None,
        "",
        "null",
        '{"n":1}',
        '[{"n":1}',
        '[{"n":1}] x',
        '[{"n":1}]]',
        "[],[]",
    ]
    invalid += ["[{'n':1}]", '[{"n":"1"}]', '[{"n":1.5}]', '[{"n":1},2]', '[{"n":1},]']
    invalid += ['[]],"x":[1', '[]],"closed":true}', '[],null],"values":[[]']
    expected = {
        ' [{"n":1,"other":2},{}] ': [(1,), (None,)],
        "[]": [],
        **dict.fromkeys(invalid),
    }
    assert (
        apply(lambda text: parse_strictly(text, "array<struct<n:bigint>>"), expected)
        == expected
    )


def test_scalar_members_preserves_json_types(apply):
    expected = {
        '{"a":"007","b":"true","c":"[1]","d":"\'"}': [
            ("a", "string", "007"),
            ("b", "string", "true"),
            ("c", "string", "[1]"),
            ("d", "string", "'"),
        ],
        '{"n":-2,"t":false,"z":null,"l":["x"],"o":{"k":1,"k":2}}': [
            ("n", "number", "-2"),
            ("t", "boolean", "false"),
            ("z", "null", None),
        ],
        '{"a":1,"a":2,"b":1,"b":[]}': [("a", "number", "2")],
        r'{"A.b \"c\" é":"\\"}': [('A.b "c" é', "string", "\\")],
        "{}": [],
        "[1]": None,
    }
    assert apply(scalar_members, expected) == expected


def test_scalar_members_parses_long_strings_without_truncation(apply):
    text = '{"a":"' + "\\n" * 200_000 + '"}'
    assert apply(scalar_members, [text])[text] == [("a", "string", "\n" * 200_000)]


@pytest.mark.parametrize(
    ("form", "line", "time"),
    [
        (
            ISO,
            "2025-03-25T10:00:00.123+0100:  m",
            datetime(2025, 3, 25, 9, 0, 0, 123_000),
        ),
        (C_TIME, "Sun Apr  1 10:00:00 2025 m", datetime(2025, 4, 1, 10)),
        (LOG4J, "25/04/01\t10:00:00 warn m", datetime(2025, 4, 1, 10)),
        (LOG4J, "25/02/30 10:00:00 INFO m", None),
    ],
)
def test_log_formats_extract_header_and_timestamp(apply, form, line, time):
    def parse(text):
        return F.struct(form.header(text), form.time(form.header(text)))

    assert apply(parse, [line, f" {line}"]) == {
        line: (line[:-1], time),
        f" {line}": ("", None),
    }


def test_log_types_depend_on_path_and_node_role(spark):
    expected = {
        ("/platform/driver/logs/log4j-active.log", True): "driver-log4j",
        ("/platform/driver/logs/log4j-active.log", False): None,
        ("/platform/driver/logs/log4j-activexlog", True): None,
        ("/platform/driver/eventlogs/1/eventlog", True): "spark-eventlog",
        ("/platform/driver/eventlogs//eventlog", True): None,
        ("/platform/init_scripts/a.stderr.log", False): "worker-init-script-stderr",
        ("/platform/spark/work/app-1/2/stdout", False): "executor-stdout",
        ("/platform/spark/work/app-1/2/stdout", True): None,
    }
    files_df = spark.createDataFrame(
        list(expected), "file_path string, is_driver boolean"
    )
    matched_type = F.coalesce(
        *(F.when(has_log_type(name), name) for name in expected.values() if name)
    )
    for path, is_driver, *actual in files_df.select(
        "*", log_type(), matched_type
    ).collect():
        assert actual == [expected[path, is_driver]] * 2
