"""Published tables: each run replaces the last one, a failed run leaves it alone."""

from __future__ import annotations

import pytest
from docketlink.plans import extracts, published
from pyspark.sql import functions as F


def test_runs_replace_the_table_only_when_complete(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = published.extract_violations(spark, root)
    second = published.extract_violations(spark, root)
    expected = extracts.extract_violations(spark, root)
    assert first.count() == second.count() == spark.table("extract_violations").count() == expected.count()
    assert spark.table("extract_violations").columns == expected.columns

    failing = spark.range(3).select(F.raise_error(F.lit("broken")).cast("string").alias("x"))
    with pytest.raises(Exception, match="broken"):
        published.publish(failing, "extract_violations")
    assert spark.table("extract_violations").count() == expected.count()

    places = []
    for n in (1, 2, 3):
        published.publish(spark.range(n), "numbers")
        places.append(spark.table("numbers").inputFiles()[0].rsplit("/", 2)[1])
        assert spark.table("numbers").count() == n
    assert places == ["a", "b", "a"]
    published.publish(spark.range(2).selectExpr("id AS other"), "numbers")
    assert spark.table("numbers").columns == ["other"]
