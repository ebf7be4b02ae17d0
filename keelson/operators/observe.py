"""Report figures of a job from the job's own run, without an extra action.

Spark computes ``observe`` metrics while the caller's action runs; a daemon
thread waits for them and logs the report, so the figure costs no second pass
over the data.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger("keelson.report")


def report_on_completion(df: DataFrame, name: str, message: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics to ``df``; when an action on the returned frame has
    run, log ``message`` formatted with the metric values."""
    obs = Observation(name)
    observed = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])

    def wait_and_log() -> None:
        try:
            log.info(message.format(**obs.get))
        except Exception:
            log.debug("report %s not produced", name)

    threading.Thread(target=wait_and_log, name=f"report-{name}", daemon=True).start()
    return observed, obs
