"""Search optimizations in page parsing must return the same results as a full search."""

from pyspark.sql import functions as F

from tillhouse.functions.arrays import take_in_range
from tillhouse.functions.offers import may_end_in_partial_stock_phrase


def test_detects_text_that_may_end_in_partial_stock_phrase(spark):
    expected = {
        "item sem": True,
        "SEM": True,
        "já Em": True,
        "R$ 9,90": False,
        "": False,
    }
    tails_df = spark.createDataFrame([(tail,) for tail in expected], "tail string")
    result_df = tails_df.select("tail", may_end_in_partial_stock_phrase(F.col("tail")))
    assert dict(result_df.collect()) == expected


def test_take_in_range_matches_linear_scan_for_short_and_long_arrays(spark):
    cases = [
        (list(range(0, 3 * size, 3)), start, start + width)
        for size in (0, 1, 16, 17, 40)
        for start in (-1, 0, 4, 45, 48, 200)
        for width in (0, 1, 3, 10)
    ]
    df = spark.createDataFrame(cases, "marks array<int>, start int, stop int")
    result_df = df.withColumn("found", take_in_range(df.marks, df.start, df.stop, 2))
    for positions, start, stop, actual in result_df.collect():
        assert (
            actual
            == [position for position in positions if start <= position < stop][:2]
        )
