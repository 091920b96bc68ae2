"""Corrected meter histories and member letters against plain SQL. Meters and files of single tests are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.compare import assert_same
from verdant.operators.corrections import corrected_history
from verdant.operators.readings import clean_readings
from verdant.plans import footprints
from verdant.plans.meters import raw_readings
from verdant.session import store_dir

BULK = "meter_id long, ts timestamp_ntz, consumption double, upload_id long"
FILED = "file_id long, meter_id long, uploaded_at timestamp, ts timestamp_ntz, consumption double"


def at(hour):
    return dt.datetime(2024, 1, 30) + dt.timedelta(hours=hour)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_member_month_report(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(footprints.member_month_report(spark, data_dir), footprints.MEMBER_MONTH_REPORT_SQL, data_dir)


def test_a_file_replaces_bulk_readings_between_its_lines(spark):
    bulk = spark.createDataFrame([(1, at(h), 1.0, 7) for h in (1, 2, 3, 4)] + [(2, at(3), 1.0, 7)], BULK)
    filed = spark.createDataFrame([(5, 1, at(0), at(2), 9.0), (5, 1, at(0), at(4), 9.0), (6, None, at(0), at(1), 9.0)], FILED)
    found = sorted((r.meter_id, r.ts, r.source, r.source_id) for r in corrected_history(bulk, filed).collect())
    assert found == [(1, at(1), "bulk", 7), (1, at(2), "file", 5), (1, at(4), "file", 5), (2, at(3), "bulk", 7)]


def test_overlapping_files_equal_a_search_over_all_pairs(spark):
    rng = random.Random(4)
    bulk = [(m, at(h), 1.0, h % 3) for m in (1, 2, 3) for h in range(0, 120, 5) for _ in range(1 + (h == 50))]
    filed = []
    for file in range(14):
        meter, start, sent = rng.choice([1, 1, 2]), rng.randrange(100), at(rng.randrange(4))
        filed += [(file, meter, sent, at(start + rng.randrange(rng.choice([1, 8, 60]))), float(i)) for i in range(4)]
    covers = {}
    for file, meter, sent, ts, _ in filed:
        _, _, low, high = covers.get(file, (0, 0, ts, ts))
        covers[file] = (meter, (sent, file), min(low, ts), max(high, ts))

    def stays(meter, ts, own):
        return not any(m == meter and low <= ts <= high and (own is None or rank > own) for m, rank, low, high in covers.values())

    expected = [(m, ts, v, "bulk", u) for m, ts, v, u in bulk if stays(m, ts, None)]
    expected += [(m, ts, v, "file", f) for f, m, sent, ts, v in filed if stays(m, ts, (sent, f))]
    result = corrected_history(spark.createDataFrame(bulk, BULK), spark.createDataFrame(filed, FILED))
    assert sorted(map(tuple, result.collect())) == sorted(expected)
