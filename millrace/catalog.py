"""Job registry for the CLI and other callers that look up a job by name at runtime."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.plans import (
    audiences,
    consumers,
    events,
    extensions,
    ingestion,
    metrics,
    profiles,
    trending,
    words,
)

FAMILIES = (
    ingestion,
    events,
    consumers,
    words,
    metrics,
    trending,
    profiles,
    audiences,
    extensions,
)


class NamedJob(NamedTuple):
    """A job function, its family, and the equivalent DuckDB SQL, if any."""

    run: Callable[..., DataFrame]
    family: str
    sql: str | None

    @property
    def purpose(self) -> str:
        """The summary line of the job's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def options(self) -> list[inspect.Parameter]:
        """The job's keyword-only parameters, all of which have defaults."""
        parameters = inspect.signature(self.run).parameters.values()
        return [
            parameter
            for parameter in parameters
            if parameter.kind is parameter.KEYWORD_ONLY
        ]


def discover_jobs() -> dict[str, NamedJob]:
    """Return a ``NamedJob`` for each public function defined in the job family modules, keyed by name."""
    return {
        name: NamedJob(
            member,
            family.__name__.rpartition(".")[2],
            getattr(family, f"{name.upper()}_SQL", None),
        )
        for family in FAMILIES
        for name, member in vars(family).items()
        if inspect.isfunction(member)
        and member.__module__ == family.__name__
        and not name.startswith("_")
    }
