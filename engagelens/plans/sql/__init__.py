"""Reference SQL (DuckDB dialect) stating what each model and report returns.

Each ``<name>.sql`` file holds one SELECT over the raw tables or over other
named models; its first line, ``-- uses: a, b``, names the models it reads.
``reference_sql(name)`` inlines those dependencies as common table
expressions, giving one self-contained statement over the five raw tables.
The tests run these statements in DuckDB and compare them with the Spark
jobs.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


@cache
def _parts(name: str) -> tuple[tuple[str, ...], str]:
    text = _read(name)
    first, _, rest = text.partition("\n")
    if not first.startswith("-- uses:"):
        raise ValueError(f"{name}.sql must start with a '-- uses:' line")
    deps = tuple(d.strip() for d in first[len("-- uses:"):].split(",") if d.strip())
    return deps, rest.strip().rstrip(";")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """One statement for ``name`` with every model it depends on inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _parts(n)[0]:
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_parts(n)[1]}\n)" for n in order[:-1]]
    body = _parts(name)[1]
    return (f"WITH {',\n'.join(ctes)}\n{body}" if ctes else body) + "\n"
