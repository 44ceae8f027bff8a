"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file beside this module is DuckDB SQL over the
tables registered as views under their own names.  The tests run it next
to the Spark query and compare the rows.  Queries that depend on the strict
JSON contract have no file: DuckDB's JSON reader is more lenient than the
contract, so those queries are tested against a brute-force check instead.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
