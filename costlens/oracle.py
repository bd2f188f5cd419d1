"""Reference SQL for the reports, used to test them against an independent engine.

Each report that SQL can state exactly has a ``<report>.sql`` file next to
the module that computes it. The SQL is written for DuckDB over views named
like the stored tables, with the reports' default parameters. Ratios are
rounded in integer arithmetic so that the reference does not inherit
floating-point ties.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Map report name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_PACKAGE.rglob("*.sql"))}
