"""Tests that results stay exact when tasks fail after producing rows and are retried."""

from pyspark import TaskContext

from feedmill.operators.records import count_by_stage
from tests.support import collect_sorted_rows


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all of its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_once, df.schema)


def test_stage_counts_ignore_failed_attempts(spark):
    records_df = spark.range(100).selectExpr(
        "to_json(named_struct('id', id, 'text', 'two words')) AS payload"
    )
    counts = dict(collect_sorted_rows(count_by_stage(inject_task_failures(records_df))))
    assert counts == {
        "received": 100,
        "non_blank": 100,
        "posts": 100,
        "posts_with_words": 100,
        "words": 200,
    }
