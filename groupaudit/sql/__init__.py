"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the input
tables registered as views under their own names. A file may start with a
line ``-- uses: cases, latest`` to reuse shared definitions (``_cases.sql``,
``_latest.sql``, ...), which are prepended as common table expressions. The
tests run each query in Spark and in DuckDB and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _shared(name: str) -> str:
    return (HERE / f"_{name}.sql").read_text().strip().rstrip(";")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:") :].split(",") if n.strip()]
    return []


def query_sql(name: str) -> str:
    """The full SQL text of one query, shared definitions included."""
    return with_shared((HERE / f"{name}.sql").read_text())


def with_shared(text: str) -> str:
    """``text`` with the shared definitions that its first line names."""
    text = text.strip().rstrip(";")
    needed: list[str] = []

    def add(dep: str) -> None:
        for inner in _uses((HERE / f"_{dep}.sql").read_text()):
            add(inner)
        if dep not in needed:
            needed.append(dep)

    for dep in _uses(text):
        add(dep)
    if not needed:
        return text
    ctes = ",\n".join(f"{dep} AS (\n{_shared(dep)}\n)" for dep in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"


def reference_sql() -> dict[str, str]:
    """All reference queries by name."""
    return {p.stem: query_sql(p.stem) for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")}
