"""CSV round trips and the incremental (streaming) extracts."""

from __future__ import annotations

import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlink.plans import extracts, linkage
from docketlink.plans.tables import StudyTables
from docketlink.sources.csv import csv_scan_null_tokens, csv_scan_strings, csv_scan_typed
from docketlink.sources.sinks import csv_sink, write_and_reload
from docketlink.streaming.incremental_extract import run_incremental_extracts


def test_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(
        [("007", " Yes ", 3, None), ("012", "N/A", None, "a,b"), ("013", "NA", 5, 'say "hi"')],
        "bbl string, answer string, n int, note string")
    path = f"{scratch_dir}/sheet"
    csv_sink(df, path)
    text = csv_scan_strings(spark, path)
    assert sorted(r.bbl for r in text.collect()) == ["007", "012", "013"]
    assert {r.answer for r in text.collect()} == {"Yes", "N/A", "NA"}
    tokens = csv_scan_null_tokens(spark, path, ("", "NA", "N/A"))
    assert sorted((r.bbl, r.answer) for r in tokens.collect()) == [
        ("007", "Yes"), ("012", None), ("013", None)]
    schema = T.StructType([T.StructField("bbl", T.StringType()), T.StructField("answer", T.StringType()),
                           T.StructField("n", T.IntegerType()), T.StructField("note", T.StringType())])
    typed = {r.bbl: r for r in csv_scan_typed(spark, path, schema).collect()}
    assert typed["007"].n == 3 and typed["012"].n is None and typed["013"].note == 'say "hi"'
    assert typed["012"].note == "a,b"
    part = csv_scan_typed(spark, path, T.StructType([schema["n"], schema["bbl"]]), multi_line=False)
    assert {r.bbl: r.n for r in part.collect()} == {"007": 3, "012": None, "013": 5}


def test_study_reads_csv_like_parquet(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    for name in ("court_cases", "case_fixes", "code_violations"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        table.write.option("header", True).option("escape", '"').option("emptyValue", '""').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch_dir}/{name}.csv")
    from_csv = linkage.case_violation_detail(StudyTables(spark, scratch_dir, "csv"))
    from_parquet = linkage.case_violation_detail(StudyTables(spark, root))
    assert from_csv.count() and from_csv.exceptAll(from_parquet).isEmpty() and from_parquet.exceptAll(from_csv).isEmpty()


def test_incremental_extract_matches_batch(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    src_v, src_c = f"{scratch_dir}/src_v", f"{scratch_dir}/src_c"
    viol = spark.read.parquet(f"{root}/code_violations.parquet")
    comp = spark.read.parquet(f"{root}/tenant_complaints.parquet")
    first_v, late_v = viol.randomSplit([0.8, 0.2], seed=3)
    first_c, late_c = comp.randomSplit([0.8, 0.2], seed=3)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    first_v.write.parquet(f"{src_v}/batch=1")
    first_c.write.parquet(f"{src_c}/batch=1")
    run_incremental_extracts(spark, src_v, src_c, out, ck)
    # late rows land as new files; the second run reads only those
    late_v.write.parquet(f"{src_v}/batch=2")
    late_c.write.parquet(f"{src_c}/batch=2")
    run_incremental_extracts(spark, src_v, src_c, out, ck)
    t = StudyTables(spark, root)
    batch_v = extracts.extract_violations(t)
    batch_c = extracts.extract_complaints(t)
    inc_v = spark.read.parquet(f"{out}/violations").select(*batch_v.columns)
    inc_c = spark.read.parquet(f"{out}/complaints").select(*batch_c.columns)
    assert inc_v.exceptAll(batch_v).count() == 0 and batch_v.exceptAll(inc_v).count() == 0
    assert inc_c.exceptAll(batch_c).count() == 0 and batch_c.exceptAll(inc_c).count() == 0


def test_written_table_leaves_no_shuffle_files(spark, scratch_dir):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for f in disk.getAllFiles().mkString("\n").split("\n") if (name := f.rsplit("/", 1)[-1]).startswith("shuffle_")}
    before = shuffled()
    rows = write_and_reload(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), f"{scratch_dir}/counts")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 7
