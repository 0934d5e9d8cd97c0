import itertools
import random

from onblocks.operators.joins import range_join, left_range_join
from onblocks.workspace import create_local_df
from tests.compare import assert_same_rows, collect_sorted_rows

POINTS = [(key, minute) for key in "ab" for minute in range(-160, 320)]
POINT_SCHEMA = "key string, minute int"
SPAN_SCHEMA = "key string, first_minute int, end_minute int, span_no int"


def test_range_join_matches_point_to_each_containing_interval_once(spark):
    rng = random.Random(0)
    starts = rng.choices(range(-150, 150), k=160)
    intervals = [
        (rng.choice("ac"), start, start + length, length)
        for length, start in enumerate(starts)
    ]
    points = create_local_df(spark, [*POINTS, ("a", None), (None, 0)], POINT_SCHEMA)

    expected = [
        (key, minute, interval_id)
        for key, start, end, interval_id in intervals
        if key == "a"
        for minute in range(start, end)
    ]
    assert_same_rows(
        collect_sorted_rows(
            range_join(
                points,
                create_local_df(spark, intervals, SPAN_SCHEMA),
                ["key"],
                "minute",
            )
        ),
        expected,
    )


def test_left_range_join_keeps_unmatched_points(spark):
    boundaries = sorted(random.Random(0).choices(range(-150, 300), k=25))
    intervals = [
        ("a", start, end, interval_id)
        for interval_id, (start, end) in enumerate(itertools.pairwise(boundaries))
        if interval_id % 4
    ]
    interval_by_point = {
        (key, minute): interval_id
        for key, start, end, interval_id in intervals
        for minute in range(start, end)
    }

    points = create_local_df(spark, POINTS, POINT_SCHEMA)
    joined_df = left_range_join(
        points, create_local_df(spark, intervals, SPAN_SCHEMA), ["key"], "minute"
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(*point, interval_by_point.get(point)) for point in POINTS],
    )
