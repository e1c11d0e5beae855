"""Running independent Spark actions together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(tasks: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions at the same time from driver threads.

    Jobs that do not read each other's output (tables of one build stage, checks
    on different tables) then share the cluster instead of queueing.  Results come
    back in task order; the first failure is raised after all have finished.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
