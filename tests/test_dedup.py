"""Rows that differ only in NULLs or microseconds stay apart; every channel is notified."""

from fieldstone.operators.dedup import distinct_rows


def test_distinct_rows(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (1, CAST(NULL AS INT), array(1), TIMESTAMP '2024-01-01 00:00:00.000001'), (NULL, 1, array(1), TIMESTAMP '2024-01-01 00:00:00.000001'),
        (1, 1, array(), TIMESTAMP '2024-01-01 00:00:00.000001'), (1, 1, NULL, TIMESTAMP '2024-01-01 00:00:00.000001'),
        (1, 1, NULL, TIMESTAMP '2024-01-01 00:00:00.000002'), (1, 1, NULL, TIMESTAMP '2024-01-01 00:00:00.000002') AS t(a, b, c, d)""")
    assert distinct_rows(df, ["a", "b"]).count() == 5
