"""Running independent Spark jobs of one step side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def run_together(*steps):
    """Run independent steps (callables that each submit Spark jobs) at the
    same time and return their results in order.

    Spark schedules jobs from several threads of one application
    concurrently, so small jobs that would leave executors idle one after the
    other share the cluster instead.  The first failure is raised.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
