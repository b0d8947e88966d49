"""The cost of merging new work lines into the visits."""

from returnwise.plans import stages
from returnwise.streaming.upsert import merge_counts, merge_parts, partial_visits


def test_new_lines_are_shuffled_once_with_the_state(spark, small_dir):
    for merge, rows in zip((merge_parts, merge_counts), partial_visits(stages.raw_lines(spark, small_dir))):
        plan = merge(rows.union(rows))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
