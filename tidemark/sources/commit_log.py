"""A log of a table's states, so that several jobs can change it at the same time.

Each entry of ``_log`` is a numbered file that holds the whole state as JSON, for
example which folders make up the table. A job writes its data first and then
publishes the next entry, which succeeds only if nobody else has taken that
number; otherwise it applies its change to the newer state and tries again. So
readers see each change whole or not at all, and what a stopped job leaves behind
is in no entry.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from tidemark.sources import fs


def _entry(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/_log/{number:010d}"


def _numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name) for name in fs.list_names(spark, f"{root.rstrip('/')}/_log") if name.isdigit())


def _load(spark: SparkSession, root: str, number: int) -> dict:
    return json.loads(fs.read_text(spark, _entry(root, number)))


def current(spark: SparkSession, root: str) -> dict:
    """The newest state, empty before the first entry."""
    numbers = _numbers(spark, root)
    return _load(spark, root, numbers[-1]) if numbers else {}


def history(spark: SparkSession, root: str) -> list[dict]:
    """All states, oldest first."""
    return [_load(spark, root, number) for number in _numbers(spark, root)]


def change(spark: SparkSession, root: str, step: Callable[[dict], dict | None]) -> dict | None:
    """Publish what ``step`` makes of the newest state, and return it.

    ``step`` is called again whenever another job was faster. It must not modify
    its argument, and returns None to leave the state as it is.
    """
    while True:
        numbers = _numbers(spark, root)
        state = step(_load(spark, root, numbers[-1]) if numbers else {})
        if state is None or fs.publish(spark, _entry(root, numbers[-1] + 1 if numbers else 1), json.dumps(state)):
            return state
