"""Tests that sketch-based estimates match exact results within their error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from glyphtide.operators import repeats
from glyphtide.plans import analytics, monitoring
from glyphtide.schemas import SAMPLES_SCHEMA
from tests import plain
from tests.compare import to_tuples
from tests.made_up import image, sample


@pytest.fixture(scope="module", params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(data_dir):
    return plain.table(data_dir, "digit_samples")


def test_distinct_images(spark, data_dir, rows):
    images_by_hour = defaultdict(list)
    for row in plain.filter_valid_images(rows):
        hour = row["ingest_timestamp"].replace(minute=0, second=0, microsecond=0)
        images_by_hour[hour].append(plain.image(row))
    actual = sorted(to_tuples(analytics.approx_distinct_images(spark, data_dir)))

    assert [hour for hour, *_ in actual] == sorted(images_by_hour)
    seen = set()
    for hour, row_count, *estimates in actual:
        seen.update(images_by_hour[hour])
        assert row_count == len(images_by_hour[hour])
        assert estimates == pytest.approx(
            [len(set(images_by_hour[hour])), len(seen)], rel=0.05, abs=3
        )


def test_frequent_images(spark, data_dir, rows):
    counts = Counter(map(plain.image, plain.filter_valid_images(rows)))
    actual = to_tuples(analytics.approx_frequent_images(spark, data_dir))
    expected = [
        (list(pixels), n) for pixels, n in counts.items() if n * 200 >= counts.total()
    ]
    assert expected and sorted(actual) == sorted(expected)


def test_frequent_image_threshold_is_inclusive(stored):
    image_numbers = [0] * 5 + [1] * 4 + list(range(2, 993))
    rows = [
        sample(index, image_no=image_no) for index, image_no in enumerate(image_numbers)
    ]
    assert to_tuples(repeats.find_frequent_images(stored(SAMPLES_SCHEMA, rows))) == [
        (image(0), 5)
    ]


def test_latency_percentiles(spark, data_dir, rows):
    latencies_by_period = defaultdict(list)
    for row in rows:
        if plain.is_finite(row["latency_ms"]):
            for period in ("all", row["ingest_timestamp"].date().isoformat()):
                latencies_by_period[period].append(row["latency_ms"])
    actual = to_tuples(monitoring.approx_latency_percentiles(spark, data_dir))

    keys = [
        (period, percentile)
        for period in sorted(latencies_by_period)
        for percentile in (50, 90, 95, 99)
    ]
    assert sorted(row[:2] for row in actual) == keys
    for period, percentile, row_count, estimate in actual:
        latencies = np.array(latencies_by_period[period])
        assert row_count == len(latencies)
        assert np.mean(latencies < estimate) <= percentile / 100 + 0.002
        assert np.mean(latencies <= estimate) >= percentile / 100 - 0.002
