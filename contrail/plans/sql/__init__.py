"""Expected-result statements in DuckDB SQL, one file per report, stating what the
report returns over views named ``bookings``, ``passengers`` and
``feed_lines``. The tests run them next to the Spark reports and compare."""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Report name -> SQL text, for every ``<name>.sql`` in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
