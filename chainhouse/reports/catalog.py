"""Registry of all reports, keyed by name."""

import inspect

from chainhouse.reports import (
    activity,
    conversions,
    estimates,
    gas,
    graph,
    pages,
    quality,
    records,
    trials,
)

REPORTS = {
    name: report
    for module in (
        activity,
        conversions,
        estimates,
        gas,
        graph,
        pages,
        quality,
        records,
        trials,
    )
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}
