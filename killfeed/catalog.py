"""Every runnable job by name, for the command line and for tests."""

from __future__ import annotations

import inspect

from .plans import approx, chat, clans, detector, events, feed, ingest, leagues, live, logs, players, privacy, ratings, rivals, session, streams

_MODULES = (approx, chat, clans, detector, events, feed, ingest, leagues, live, logs, players, privacy, ratings, rivals, session, streams)


def _is_job(module, name: str, value) -> bool:
    """Jobs are a module's own public functions of (spark, folder) that need nothing more and return rows."""
    if name.startswith("_") or not inspect.isfunction(value) or value.__module__ != module.__name__:
        return False
    signature = inspect.signature(value)
    if signature.return_annotation != "DataFrame":
        return False
    parameters = list(signature.parameters.values())
    names = [p.name for p in parameters[:2]]
    return names == ["spark", "folder"] and all(p.default is not p.empty for p in parameters[2:])


JOBS = {name: value for module in _MODULES for name, value in vars(module).items() if _is_job(module, name, value)}
