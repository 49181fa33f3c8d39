from fieldstone.functions.common import format_currency


def test_format_currency(spark):
    df = spark.createDataFrame([("1234567.5",), ("-12.34",), ("0",)], "s string").selectExpr("cast(s as decimal(38,2)) a")
    got = [r.t for r in df.select(format_currency("a").alias("t")).collect()]
    assert got == ["$1,234,567.50", "-$12.34", "$0.00"]
