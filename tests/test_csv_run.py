"""CSV files give back what was written, and result sets change as a whole."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from docketlink.plans.csv_run import SOURCES, study_csv_run
from docketlink.sources.csv import csv_table
from docketlink.sources.sinks import csv_sink

ODD = [None, "", '"', '""', "a,b", 'say "hi"', "\\", 'x\\"', "line\nbreak", "\r", "a\r\nb", " lead", "trail ", "\t", "007", "é日本", "#c", "null", "NA", 'a"b\nc,d\\', "﻿x"]


def test_text_and_times_come_back(spark, scratch_dir):
    rows = [(a, b, i, dt.datetime(2016, 3, 13, 2, 30, 0, i), dt.date(2016, 2, 29), i / 7, i % 2 == 0) for i, (a, b) in enumerate((a, b) for a in ODD for b in ODD)]
    df = spark.createDataFrame(rows, "a string, b string, i long, at timestamp, day date, x double, f boolean")
    csv_sink(df, f"{scratch_dir}/odd", rows_per_file=50)
    assert Counter(csv_table(spark, f"{scratch_dir}/odd", df.schema).collect()) == Counter(df.collect())
