"""Registry of all built-in queries, keyed by name."""

import inspect

from tickloom.plans import (
    archive,
    dashboards,
    ingest,
    layers,
    live,
    market,
    models,
    points,
    prices,
)

QUERIES = {
    name: member
    for module in (
        layers,
        points,
        dashboards,
        ingest,
        archive,
        prices,
        market,
        live,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
