"""Check the sizes and uniformity of random train/test splits and shuffled mini-batches."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from glyphtide.operators import splits
from glyphtide.plans import datasets
from glyphtide.schemas import SAMPLES_SCHEMA
from tests import plain
from tests.compare import to_tuples


@pytest.fixture(scope="module")
def usable(awkward_tables):
    rows = plain.filter_valid_samples(plain.table(awkward_tables, "digit_samples"))
    return sorted(rows, key=lambda row: row["sample_id"])


@pytest.mark.parametrize(
    ("row_count", "train_rows"), [(0, 0), (1, 0), (2, 1), (50_001, 40_000)]
)
def test_exact_split_train_size_is_80_percent_rounded_down(
    spark, row_count, train_rows
):
    df = spark.range(row_count).toDF("sample_id")
    assert splits.sizes(df, splits.exact_train_condition(df)) == (
        train_rows,
        row_count - train_rows,
    )


def test_exact_split_is_uniform_and_independent_of_file_layout(
    spark, stored, awkward_tables, usable
):
    assignments = sorted(
        to_tuples(datasets.exact_train_test_split(spark, awkward_tables))
    )
    assert [row[:2] for row in assignments] == [
        (row["sample_id"], row["label"]) for row in usable
    ]
    train_mask = np.array([split == "train" for *_, split in assignments])
    assert train_mask.sum() == len(usable) * 4 // 5
    for decile in np.array_split(train_mask, 10):
        assert abs(decile.sum() - 0.8 * len(decile)) <= 2 * math.sqrt(len(decile)) + 1

    repartitioned_df = stored(SAMPLES_SCHEMA, usable, files=5)
    train_ids_df = repartitioned_df.filter(
        splits.exact_train_condition(repartitioned_df)
    ).select("sample_id")
    assert sorted(to_tuples(train_ids_df)) == [
        row[:1] for row in assignments if row[2] == "train"
    ]


def test_image_split_assignment_is_stable_as_table_grows(
    spark, stored, awkward_tables, usable
):
    assignments = {
        row[0]: row[1:]
        for row in to_tuples(datasets.leak_free_split(spark, awkward_tables))
    }
    ids_by_image = defaultdict(list)
    for row in usable:
        ids_by_image[plain.image(row)].append(row["sample_id"])

    assert len(assignments) == len(usable)
    for ids in ids_by_image.values():
        assert {assignments[sample_id] for sample_id in ids} == {
            (ids[0], assignments[ids[0]][1])
        }
    train_image_count = sum(
        assignments[ids[0]][1] == "train" for ids in ids_by_image.values()
    )
    assert abs(train_image_count - 0.8 * len(ids_by_image)) <= 2 * math.sqrt(
        len(ids_by_image)
    )
    subset_assignments = to_tuples(
        splits.split_by_image(stored(SAMPLES_SCHEMA, usable[::7]))
    )
    assert all(
        split == assignments[sample_id][1] for sample_id, _, split in subset_assignments
    )


def test_each_epoch_reshuffles_samples_into_full_batches(spark, awkward_tables, usable):
    assignments = sorted(
        to_tuples(datasets.shuffled_mini_batches(spark, awkward_tables))
    )
    orderings = [list(range(len(usable)))]
    for epoch in range(1, 6):
        ids, batches = zip(*[row[1:] for row in assignments if row[0] == epoch])
        assert list(ids) == [row["sample_id"] for row in usable]
        assert Counter(batches) == Counter(index // 32 for index in range(len(usable)))
        orderings.append(batches)
    for left, right in combinations(orderings, 2):
        assert abs(np.corrcoef(left, right)[0, 1]) < 5 / math.sqrt(len(usable))
