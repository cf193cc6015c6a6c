"""Run independent steps concurrently while respecting table dependencies."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cdcmart.models.catalog import MODELS, with_upstream

Result = TypeVar("Result")


def concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run all steps concurrently. If one fails, its error is raised after the others finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_in_dependency_order(
    spark: SparkSession, names: Iterable[str], step: Callable[[str], Result]
) -> dict[str, Result]:
    """Call `step` for each named table in dependency order, running independent tables concurrently.

    If a step fails, its downstream tables are skipped and its error is raised after the others finish.
    """
    requested_tables = {MODELS[name].name for name in names}
    futures: dict[str, Future] = {}

    def run_after_upstream(upstream_futures: list[Future], name: str) -> Result:
        for future in upstream_futures:
            future.result()
        return step(name)

    with ThreadPoolExecutor(len(MODELS)) as pool:
        for name in (name for name in MODELS if name in requested_tables):
            upstream_futures = [
                futures[dependency]
                for dependency in with_upstream([name])
                if dependency in futures
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_after_upstream),
                upstream_futures,
                name,
            )
    return {name: future.result() for name, future in futures.items()}
