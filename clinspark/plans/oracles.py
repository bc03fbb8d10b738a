"""Look up the expected-result SQL constant of a query by its name.

Each query with a statable result has a ``<NAME>_SQL`` constant beside its
code (``study_sql``, ``admission_sql``); this maps names to them.
"""

from __future__ import annotations

import importlib

_MODULES = ("clinspark.plans.study_sql", "clinspark.plans.admission_sql", "clinspark.plans.jobs_sql", "clinspark.plans.streams_sql", "clinspark.plans.histories_sql")


def expected_sql(name: str) -> str | None:
    const = f"{name.upper()}_SQL"
    for mod_name in _MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ImportError:
            continue
        if hasattr(mod, const):
            return getattr(mod, const)
    return None
