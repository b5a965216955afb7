from pyspark.sql.functions import lit, xxhash64

from accesslens.llm.columns import bounded_sample, stash_columns, restore_columns


def test_bounded_sample_returns_rows_with_lowest_hashes(spark):
    df = spark.range(50_000)
    assert bounded_sample(df, 40, "id").collect() == df.sort(xxhash64("id")).take(40)
    assert bounded_sample(spark.range(9), 40, "id").count() == 9


def test_restores_stashed_columns_with_special_or_colliding_names(spark):
    names = ["a.b", "c`d", "stashed_e", "Score"]
    stashed = stash_columns(
        spark.createDataFrame([(1, 2, 3, 4)], names), e=lit(5), score=lit(6)
    )
    assert restore_columns(stashed).first().asDict() == dict(zip(names, [1, 2, 3, 4]))
    assert restore_columns(stashed, "score", "e").first() == (1, 2, 3, 6, 5)
