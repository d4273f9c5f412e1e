"""Tests that rows get the same group aggregates whether or not the group key is a hot key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import assert_rows_equal, table
from tieout.operators.groups import apply_within_groups


@pytest.mark.usefixtures("any_slicing")
def test_attaches_group_and_subgroup_aggregates_to_rows(spark):
    def add_aggregates(df, attach):
        with_size_df = attach(df, ["team"], {"size": count("*")})
        with_max_df = attach(with_size_df, ["odd", "team"], {"top": F.max("n")})
        return with_max_df.select("n", "size", "top")

    rows = [(0 if n < 40 else n, n % 2, n) for n in range(50)]
    actual_df = apply_within_groups(
        table(spark, rows, "team int, odd int, n int"), ["team"], add_aggregates
    )
    assert_rows_equal(
        actual_df, [(n, 40, 38 + n % 2) if n < 40 else (n, 1, n) for n in range(50)]
    )
