"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each `<job>.sql` file beside the job's code states in plain SQL what the job
returns; tests run it in DuckDB over the same Parquet tables and compare. A
first line `-- needs: a, b` names other SQL files whose queries this one
reads by name; they are inlined as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_ROOT = _HERE.parent
_DIRS = [_HERE, _ROOT / "operators", _ROOT / "streaming"]


def _path(name: str) -> Path:
    for d in _DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(f"no reference SQL named {name}")


def _parts(name: str) -> tuple[list[str], str]:
    text = _path(name).read_text()
    needs: list[str] = []
    body = []
    for line in text.splitlines():
        s = line.strip()
        if s.startswith("-- needs:"):
            needs += [n.strip() for n in s[len("-- needs:"):].split(",") if n.strip()]
        elif s.startswith("--"):
            continue
        else:
            body.append(line)
    return needs, "\n".join(body).strip().rstrip(";")


def _ctes(name: str, seen: dict[str, str]) -> None:
    needs, body = _parts(name)
    for n in needs:
        if n not in seen:
            _ctes(n, seen)
    seen[name] = body


def reference_sql(name: str) -> str:
    """The self-contained DuckDB query that states what job `name` returns."""
    needs, body = _parts(name)
    seen: dict[str, str] = {}
    for n in needs:
        if n not in seen:
            _ctes(n, seen)
    if not seen:
        return body
    ctes = ",\n".join(f"{n} AS (\n{b}\n)" for n, b in seen.items())
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for d in _DIRS for p in d.glob("*.sql"))
