"""Tests that feature vectors built from codes match those MLlib assembles from indicator names."""

import numpy as np
import pytest

from tabscore.models.boosting import BoostParams
from tabscore.models.features import FeatureSpace
from tabscore.models.leaves import with_leaf_flags
from tabscore.models.linear import rows_with_leaves, with_coded_vectors, with_vectors
from tabscore.models.patterns import Patterns


@pytest.fixture(scope="module")
def patterns(spark):
    df = spark.range(0, 210, 1, 2).selectExpr(
        "id",
        "get(array(0D, -1.5D, 2D, double('NaN'), double('Infinity'), 7D), int(id % 7)) AS x",
        "get(array('red', 'Red'), int(id % 3)) AS colour",
        "get(array('a', 'b', '', 'unseen'), int(id % 5)) AS town",
        "int(id % 7 + id % 3 + id % 5 > 5) AS y",
    )
    space = FeatureSpace.fit(df.where("town <> 'unseen'"), ["x"], ["colour"], ["town"])
    return with_leaf_flags(
        Patterns.of(df, space, "y"), "true", BoostParams(trees=3, depth=2)
    )


@pytest.mark.parametrize(
    "names", [None, ["f5", "town", "colour_Red", "x", "f0"], ["f1"], ["x"]]
)
def test_vectors_from_codes_match_vectors_from_names(patterns, names):
    space = patterns.space.select(names or patterns.space.names)
    actual = with_coded_vectors(patterns.rows, space)
    expected = with_vectors(rows_with_leaves(patterns), space)
    assert actual.schema["features"].metadata == expected.schema["features"].metadata
    arrays = (
        [row.features.toArray() for row in df.orderBy("id").collect()]
        for df in (actual, expected)
    )
    np.testing.assert_array_equal(*arrays)
