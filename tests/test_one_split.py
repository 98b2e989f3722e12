"""The one-split tree against a search over all groups of values."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.one_split import fit_one_split


def test_split_is_the_best_of_all_groups_of_values(spark):
    rows = [(str(i % 7), "abc"[i * i % 3], float(i * 37 % 11 + 5 * (i % 7 in (1, 4)))) for i in range(60)]
    train = spark.createDataFrame(rows, "item string, store string, label double")
    tree = fit_one_split(train, ["item", "store"], "label")
    got = [r.prediction for r in tree.transform(train).select("prediction").collect()]
    assert len(set(got)) == 2

    def error(labels):
        return sum((y - sum(labels) / len(labels)) ** 2 for y in labels)

    errors = [error([r[2] for r in rows if r[c] in group]) + error([r[2] for r in rows if r[c] not in group])
              for c in (0, 1) for values in [sorted({r[c] for r in rows})]
              for k in range(1, len(values)) for group in combinations(values, k)]
    assert sum((r.label - r.prediction) ** 2 for r in tree.transform(train).collect()) == pytest.approx(min(errors))


def test_many_values_unseen_and_missing_ones(spark):
    train = spark.range(200_000).select((F.col("id") % 100_000).cast("string").alias("item"), F.lit("1").alias("store"),
                                        F.when(F.col("id") % 100_000 < 300, 1.0).otherwise(9.0).alias("label"))
    tree = fit_one_split(train, ["item", "store"], "label")
    cases = spark.createDataFrame([("299", "1"), ("300", "1"), ("new", "1"), (None, None)], "item string, store string")
    assert sorted(r.prediction for r in tree.transform(cases).collect()) == [1.0, 9.0, 9.0, 9.0]


def test_equal_rows_have_no_split(spark):
    train = spark.createDataFrame([("a", 2.0), ("a", 4.0)], "item string, label double")
    assert [r.prediction for r in fit_one_split(train, ["item"], "label").transform(train).collect()] == [3.0, 3.0]
