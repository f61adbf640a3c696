import datetime as dt

from pyspark.sql import functions as F

from riskfold.functions.timeparse import parse_event_time

UTC = dt.timezone.utc


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(F.unix_micros(parse_event_time("s")).alias("us")).collect()
    return [r.us for r in rows]


def _us(*args):
    return int(dt.datetime(*args, tzinfo=UTC).timestamp()) * 1_000_000


def test_accepted_layouts(spark):
    got = _parse(
        spark,
        [
            "2024-01-01T10:00:00Z",
            "2024-01-01 10:00:00",
            "2024-01-01T10:00:00+03:00",
            "2024-01-01T10:00:00-02:30",
            "2024-01-01",
            "2024-01-01T10:00:00.5Z",
            "2024-01-01T10:00:00.1234567",
        ],
    )
    assert got == [
        _us(2024, 1, 1, 10),
        _us(2024, 1, 1, 10),
        _us(2024, 1, 1, 7),
        _us(2024, 1, 1, 12, 30),
        _us(2024, 1, 1),
        _us(2024, 1, 1, 10) + 500_000,
        _us(2024, 1, 1, 10) + 123_456,
    ]


def test_unreadable_text_is_null(spark):
    junk = [
        "31/12/2023 10:00",
        "2023-02-30",
        "2024-01-01T24:00:00Z",
        "",
        "  ",
        "N/A",
        "pending",
        "2024-01-01T10:00",
        " 2024-01-01",
        "2024-01-01\n",
        "x" * 5000 + "中Ж",
        None,
    ]
    assert _parse(spark, junk) == [None] * len(junk)


def test_each_text_is_matched_once(spark):
    parsed = spark.createDataFrame([("2024-01-01",)], "s string").select(parse_event_time("s").alias("time"))
    plan = parsed._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike(") == 1 and "regexp_extract" not in plan


def test_time_without_a_zone_is_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _parse(spark, ["2024-01-01", "2024-01-01 10:00:00.25", "2024-01-01T10:00:00-05:30", "0000-01-01", "2024-01-01T10:00:00+19:00"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [_us(2024, 1, 1), _us(2024, 1, 1, 10) + 250_000, _us(2024, 1, 1, 15, 30), -62_167_219_200_000_000, None]
