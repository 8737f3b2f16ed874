"""Submit independent Spark jobs of one run side by side.

The two branches of the application read different inputs and share nothing.
Spark runs jobs submitted from several threads at the same time, so their
many small jobs fill the cluster together instead of queueing one after the
other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def side_by_side(*steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in order; errors propagate."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
