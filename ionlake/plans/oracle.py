"""Reference SQL for the deterministic queries, one ``.sql`` file per query in ``sql/``.

Each file states, in DuckDB SQL over the input tables (registered as views under their
names), what the query of the same name returns. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every query that has a reference statement."""
    out = {}
    for f in sorted(resources.files("ionlake.plans").joinpath("sql").iterdir()):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
