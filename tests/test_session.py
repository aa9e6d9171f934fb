"""Written steps: computed once per plan and input files, never served stale."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plantload.session import release_steps, reused


def test_same_plan_same_files_is_written_once(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(10).write.parquet(path)
    first = reused(spark.read.parquet(path).where(F.col("id") > 3))
    again = reused(spark.read.parquet(path).where(F.col("id") > 3))
    assert again is first
    assert reused(first) is first
    other = reused(spark.read.parquet(path).where(F.col("id") > 4))
    assert other is not first
    assert sorted(r.id for r in first.collect()) == list(range(4, 10))


def test_new_input_files_give_a_new_step(spark, scratch):
    path = os.path.join(scratch, "u")
    spark.range(5).write.parquet(path)
    before = reused(spark.read.parquet(path))
    spark.range(5, 8).write.mode("append").parquet(path)
    after = reused(spark.read.parquet(path))
    assert after is not before
    assert after.count() == 8
    assert before.count() == 5


def test_local_rows_compare_by_value(spark):
    a = reused(spark.createDataFrame([(1, "x")], "k int, v string"))
    b = reused(spark.createDataFrame([(2, "y")], "k int, v string"))
    assert [tuple(r) for r in b.collect()] == [(2, "y")]
    assert [tuple(r) for r in a.collect()] == [(1, "x")]


def test_a_rewritten_file_gives_new_rows(spark, scratch):
    path = os.path.join(scratch, "w.parquet")
    pq.write_table(pa.table({"id": [1, 2, 3]}), path)
    assert reused(spark.read.parquet(path)).count() == 3
    pq.write_table(pa.table({"id": [1, 2, 3, 4, 5]}), path)
    assert reused(spark.read.parquet(path)).count() == 5


def test_released_steps_are_gone(spark, scratch):
    spark.range(4).write.parquet(os.path.join(scratch, "r"))
    step = reused(spark.read.parquet(os.path.join(scratch, "r")))
    folder = os.path.dirname(step.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    release_steps(spark)
    assert not os.path.exists(folder)
