import datetime as dt

from pyspark.sql import functions as F

from plantload.functions import (
    cell,
    format_number_eu,
    is_proto_marker,
    is_proto_sales_type,
    normalize_routing,
    parse_dimensions,
    r2,
    run_timestamp,
)
from plantload.functions.dates import day_fraction


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_r2_rounds_the_binary_value(spark):
    assert one_col(spark, [2.675, 0.125, 0.375, -2.675, 1234567.125, None], "double", r2) == [
        2.67, 0.12, 0.38, -2.67, 1234567.12, None,
    ]


def test_r2_equals_python_near_halves_and_at_any_size(spark):
    near = [(k + 0.5) / 100 + d for k in (0, 1, 57, 12345, 99999999) for d in (-1e-5, -1e-9, 0.0, 1e-9, 1e-5)]
    values = [s * v for v in [*near, 0.001, 1e9, 1e9 + 0.125, 123456789012.345, 4e15] for s in (1, -1)]
    assert one_col(spark, values, "double", r2) == [round(v, 2) for v in values]
    assert str(one_col(spark, [float("nan"), None], "double", r2)) == "[nan, None]"


def test_cell_reads_tonnes_and_zeroes_junk(spark):
    values = ["1.5", " 2,25 ", "#N/A", "", None, "NaN", "-0.75", "abc", "1e2", "3."]
    assert one_col(spark, values, "string", cell) == [1.5, 2.25, 0.0, 0.0, 0.0, 0.0, -0.75, 0.0, 100.0, 3.0]


def test_parse_dimensions(spark):
    values = ["1.5x3000x1250 mm", "2x1000", "1,5x1000", None, "junk", "6x2500x1000 mm"]
    got = one_col(spark, values, "string", parse_dimensions)
    assert [tuple(r) for r in got] == [
        (1.5, 3000.0, 1250.0), (2.0, 1000.0, 0.0), (0.0, 1000.0, 0.0), (0.0, 0.0, 0.0), (0.0, 0.0, 0.0),
        (6.0, 2500.0, 1000.0),
    ]


def test_format_number_eu(spark):
    assert one_col(spark, [1234.5, None, -0.5, 1234567.891], "double", format_number_eu) == [
        "1.234,50", "0", "-0,50", "1.234.567,89",
    ]


def test_run_timestamp(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 5), "0,25"), (dt.datetime(2026, 1, 5), "0,3333"), (dt.datetime(2026, 1, 5), "n/a"), (None, "0,5")],
        "d timestamp_ntz, f string",
    )
    got = [r[0] for r in df.select(run_timestamp(F.col("d"), day_fraction(F.col("f")))).collect()]
    assert got == [dt.datetime(2026, 1, 5, 6, 0, 0), dt.datetime(2026, 1, 5, 7, 59, 57), None, None]
    text = df.select(F.date_format(run_timestamp(F.col("d"), day_fraction(F.col("f"))), "dd/MM/yyyy HH:mm:ss")).first()[0]
    assert text == "05/01/2026 06:00:00"


def test_proto_rules(spark):
    sales = ["AM Prototype Order", "AM Free Prototype", "AM Prototype order", "Standard", None]
    assert one_col(spark, sales, "string", is_proto_sales_type) == [True, True, False, False, False]
    markers = [None, "", "nan", "banana", "Nan", "NaN", "NAN", "PROTO", "proto client"]
    assert one_col(spark, markers, "string", is_proto_marker) == [False, False, False, False, False, False, False, True, True]


def test_routing_rewrite(spark):
    assert one_col(spark, ["XLAS1B", "LAS1", "las1", None, "R1"], "string", normalize_routing) == [
        "LAS1.", "LAS1.", "las1", None, "R1",
    ]
