import threading

import pytest

from tillhouse.session import (
    TARGET_BYTES_PER_TASK,
    configure_session,
    get_total_cores,
    get_shuffle_partitions,
    ensure_parallelism,
    estimate_task_count,
    scale_shuffle_partitions,
)
from tillhouse.steps import side_by_side


def test_configure_session_preserves_user_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "7")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    configure_session(session)
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "7"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"


def test_task_count_scales_with_input_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5000)
    small_df, large_df, huge_df = (
        session.range(n_rows) for n_rows in (10, 10**10, 10**13)
    )
    assert (
        get_total_cores(spark)
        == estimate_task_count(small_df)
        < estimate_task_count(large_df)
        < estimate_task_count(huge_df)
        == 5000
    )
    assert (
        ensure_parallelism(large_df) is large_df
        and ensure_parallelism(small_df) is not small_df
    )


def test_shuffle_partitions_grow_with_input_unless_set_by_user(spark):
    def get_plan(session, terabytes):
        df = scale_shuffle_partitions(session.range(terabytes * 2**40 // 8))
        return (
            df.groupBy(df.id % 7)
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    session = configure_session(spark.newSession())
    custom_session = configure_session(spark.newSession())
    for terabytes, max_terabytes in [(1, 1), (10, 10), (2, 10)]:
        assert f", {max_terabytes * 2**40 // TARGET_BYTES_PER_TASK})" in get_plan(
            session, terabytes
        )
    custom_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 77
    )
    assert ", 77)" in get_plan(custom_session, 10)


def test_unknown_size_inputs_and_joins_do_not_increase_shuffle_partitions(spark):
    session = configure_session(spark.newSession())
    initial_partitions = get_shuffle_partitions(session)
    unknown_size_df = session.createDataFrame([(1,)], "id long")
    scale_shuffle_partitions(
        session.range(10**6)
        .join(session.range(10**6), "id")
        .join(unknown_size_df, "id")
    )
    assert get_shuffle_partitions(session) == initial_partitions


def test_step_error_is_raised_after_concurrent_steps_finish(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise KeyError

    with pytest.raises(KeyError), side_by_side(spark) as submit:
        submit(fail)
        submit(lambda: results.append(failure_event.wait()))
    assert results == [True]
