"""Independent SQL statements of what the deterministic jobs return.

Each ``sql/<job>.sql`` file states one job's result in plain SQL over the
source tables (DuckDB dialect, for the default run instant). A file may
build on other jobs' statements with a leading ``-- uses: a, b`` line; they
are inlined as common table expressions, so every statement returned by
:func:`expected_sql` reads only the source tables. The test suite runs
them next to the Spark jobs and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _order(name: str, seen: list[str], visiting: set[str]) -> None:
    if name in seen:
        return
    if name in visiting:
        raise ValueError(f"circular SQL dependency at {name}")
    visiting.add(name)
    for dep in _uses(_read(name)):
        _order(dep, seen, visiting)
    visiting.discard(name)
    seen.append(name)


def expected_sql(name: str) -> str:
    """The statement for ``name`` with its dependencies inlined."""
    ordered: list[str] = []
    _order(name, ordered, set())
    deps = ordered[:-1]
    body = _read(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
