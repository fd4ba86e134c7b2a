"""DuckDB SQL stating the expected result of jobs, over tables registered as views.

Each ``<job>.sql`` reads the input tables by their names (``player_dim``,
``payment_fact``, ``register_log``, ``purchase_log``, ``rate_payloads``...).
Ratios are computed in integer cents and rounded half away from zero with
integer arithmetic, so the SQL does not depend on how an engine divides
decimals.

Shared steps (usable rates, staged users, priced purchases) are kept once in
``fragments/<name>.sql``.  A job file whose first line is
``-- uses: a, b`` is run with those steps as common table expressions, in
that order, around the rest of the file.  ``a as b`` names the step ``b``, so that
it can stand in for the table of that name in the steps after it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_USES = "-- uses:"


def _fragment(name: str) -> str:
    return (_HERE / "fragments" / f"{name}.sql").read_text().strip()


def expected_sql(job: str) -> str:
    text = (_HERE / f"{job}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith(_USES):
        return text
    steps = [n.split() for n in first[len(_USES):].split(",") if n.strip()]
    ctes = ",\n".join(f"{step[-1]} AS (\n{_fragment(step[0])}\n)" for step in steps)
    return f"WITH {ctes}\nSELECT * FROM (\n{rest.strip()}\n) AS result"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
