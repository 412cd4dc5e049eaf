"""Submit independent Spark jobs concurrently so that small jobs do not leave executors idle."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions in the caller's job group and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession,
    steps: Sequence[Callable[[Item], object]],
    items: Sequence[Item],
) -> None:
    """Run each item through all steps in order, with each step lagging the previous by one item.

    Each step processes items sequentially and in order, while different steps run concurrently.
    """
    for cycle in range(len(items) + len(steps) - 1):
        ready_tasks = [
            (step, cycle - lag)
            for lag, step in enumerate(steps)
            if 0 <= cycle - lag < len(items)
        ]
        run_concurrently(
            spark, [partial(step, items[index]) for step, index in ready_tasks]
        )
