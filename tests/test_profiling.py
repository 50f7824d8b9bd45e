"""Column profiles and entity columns of small tables, worked out by hand."""

from starmart.plans.profiling import entity_columns, profile_columns


def test_profile_of_odd_texts(spark):
    table = spark.createDataFrame([(" 12 ", None), ("12\n", None), ("b", None), ("a", None), ("2/29/2024", None), ("2/30/2024", None), ("b", None), ("a", None), (None, None)], "x string, y string")
    x, y = sorted(tuple(r) for r in profile_columns(table, ["x", "y"]).collect())
    assert x == ("x", 1, 6, 1, 9, 1, 1, "a", 2)
    assert y == ("y", 9, 0, None, None, 0, 0, None, 0)
    assert [tuple(r) for r in profile_columns(table.limit(0), ["x"]).collect()] == [("x", 0, 0, None, None, 0, 0, None, 0)]


def test_columns_that_follow_a_key(spark):
    rows = [(1, "a", "u"), (1, "a", "v"), (2, "b", None), (2, "b", "w"), (3, None, "x"), (None, "a", "y")]
    got = {(r[0], r[1]): tuple(r)[2:] for r in entity_columns(spark.createDataFrame(rows, "k long, c string, d string"), ["k", "c"], ["k", "c", "d"]).collect()}
    assert got == {("k", "c"): (2, 0, 1.0), ("k", "d"): (1, 1, 0.0), ("c", "k"): (2, 0, 1.0), ("c", "d"): (1, 1, 0.0)}
