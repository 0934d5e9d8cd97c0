"""Fixed-point iteration over DataFrames, with a durable checkpoint after every iteration."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from onblocks.workspace import checkpoint

Step = Callable[[DataFrame], DataFrame]


def passes(
    initial_state: DataFrame, step: Step, is_active: Column
) -> Iterator[DataFrame]:
    """Yield the initial state and each subsequent state, ending with the first that has no active rows."""
    state = checkpoint(initial_state)
    yield state
    while not state.where(is_active).isEmpty():
        state = checkpoint(step(state))
        yield state


def iterate_until_converged(
    initial_state: DataFrame, step: Step, is_active: Column
) -> DataFrame:
    """Apply `step` until no rows are active and return the final state."""
    return deque(passes(initial_state, step, is_active), maxlen=1).pop()


def propagate_min_labels(
    initial_labels: DataFrame, key_cols: Sequence[str], get_candidates: Step
) -> DataFrame:
    """Compute the minimum reachable `label` for each key by Bellman-Ford-style relaxation.

    `initial_labels` and the output of `get_candidates` must have the key columns and a `label` column. In each
    iteration, only keys whose label just improved generate candidates.
    """

    def keep_min_label(labels: DataFrame) -> DataFrame:
        # False sorts first, so a candidate that ties with the current label is not marked as improved.
        return (
            labels.groupBy(*key_cols)
            .agg(F.min(struct("label", "improved")).alias("least"))
            .select(*key_cols, "least.*")
        )

    def step(state: DataFrame) -> DataFrame:
        candidates = get_candidates(
            state.where("improved").drop("improved")
        ).withColumn("improved", lit(True))
        return keep_min_label(
            state.withColumn("improved", lit(False)).unionByName(candidates)
        )

    return iterate_until_converged(
        keep_min_label(initial_labels.withColumn("improved", lit(True))),
        step,
        col("improved"),
    ).drop("improved")
