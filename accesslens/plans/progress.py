"""Job progress tracking and early termination."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException

from accesslens.sources.filesystem import Location

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]

COMPLETE = "complete"


def open_run(runs_dir: Location) -> Location:
    """Return the latest run's numbered directory, or the next one if that run is marked COMPLETE."""
    latest_run = max(
        (int(name) for name in runs_dir.names() if name.isdigit()), default=1
    )
    is_complete = (runs_dir / f"{latest_run}/{COMPLETE}").exists()
    return runs_dir / str(latest_run + 1 if is_complete else latest_run)


def log_step(step: str) -> None:
    """Log a completed step. Jobs invoke this default callback once a step's writes are durable."""
    log.info("finished %s", step)


class JobStopped(Exception):
    """Raised by a progress callback to stop a job. Rerunning the job resumes from that point."""


@contextmanager
def stopping_after(steps: int) -> Iterator[ProgressCallback]:
    """Yield a callback that stops the job and exits the `with` block after `steps` steps."""
    completed_steps = []

    def on_progress(step: str) -> None:
        log_step(step)
        completed_steps.append(step)
        if len(completed_steps) >= steps:
            raise JobStopped(step)

    try:
        yield on_progress
    except (JobStopped, StreamingQueryException):
        # Structured Streaming wraps exceptions raised in a micro-batch.
        if len(completed_steps) < steps:
            raise
