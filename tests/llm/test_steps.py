"""Tests for the utilities shared by the operators."""

from linefill.llm.steps import materialize_and_clean_up
from tests.comparing import collect_tuples


def test_steps_inherit_caller_conf_without_modifying_its_conf_or_cache(spark):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.shuffle.partitions", "7")
    original_conf = caller_session.conf.getAll
    cached_df = caller_session.range(3).cache()

    @materialize_and_clean_up
    def double_ids(df):
        assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "7"
        assert (
            caller_session.conf.getAll == original_conf != df.sparkSession.conf.getAll
        )
        return df.selectExpr("2 * id AS id")

    result_df = double_ids(cached_df)
    assert result_df.sparkSession is caller_session and sorted(
        collect_tuples(result_df)
    ) == [(0,), (2,), (4,)]
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
