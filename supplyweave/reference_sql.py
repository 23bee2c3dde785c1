"""Independent DuckDB SQL for queries whose result plain SQL can state.

Each query's SQL lives in ``<query>.sql`` beside the Python code that
computes it.  The files share a few small macros, expanded here:

* ``{{iso_ts:EXPR}}``: ISO-8601 text to a UTC timestamp, else null;
* ``{{iso_date:EXPR}}``: ``yyyy-mm-dd`` text to a date, else null;
* ``{{jtext:PATH}}``, ``{{jint:PATH}}``, ``{{jdbl:PATH}}``: a field of the
  parsed event ``j`` as text, as a JSON integer, or as a JSON number;
* ``{{include:NAME}}``: the SQL of another query, for use as a CTE.

The tests compare each Spark query with its SQL run by DuckDB over the same
raw tables registered as views under their names.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
SQL_FILES = {p.stem: p for p in HERE.rglob("*.sql")}

ISO_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
ZONED = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _iso_ts(e: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({e}, '{ISO_TS}') THEN CAST(timezone('UTC', TRY_CAST("
        f"CASE WHEN regexp_matches({e}, '{ZONED}') THEN {e} ELSE {e} || 'Z' END AS TIMESTAMPTZ)) AS TIMESTAMP) END)"
    )


def _iso_date(e: str) -> str:
    return f"(CASE WHEN regexp_matches({e}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({e} AS DATE) END)"


def _jtext(path: str) -> str:
    return f"json_extract_string(j, '{path}')"


def _jint(path: str) -> str:
    return (
        f"(CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '{path}') AS INTEGER) END)"
    )


def _jdbl(path: str) -> str:
    return (
        f"(CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract_string(j, '{path}') AS DOUBLE) END)"
    )


MACRO = re.compile(r"\{\{(iso_ts|iso_date|jtext|jint|jdbl|include):([^{}]+?)\}\}")


def expand(sql: str) -> str:
    """Expand macros innermost first; expanded text is parked behind tokens so
    its own braces (regex quantifiers) never look like macro delimiters."""
    parked: list[str] = []

    def repl(m: re.Match) -> str:
        kind, arg = m.group(1), m.group(2).strip()
        for k, text in enumerate(parked):
            arg = arg.replace(f"\x00{k}\x00", text)
        if kind == "include":
            out = "(" + render(arg) + ")"
        else:
            out = {"iso_ts": _iso_ts, "iso_date": _iso_date, "jtext": _jtext, "jint": _jint, "jdbl": _jdbl}[kind](arg)
        parked.append(out)
        return f"\x00{len(parked) - 1}\x00"

    prev = None
    while prev != sql:
        prev, sql = sql, MACRO.sub(repl, sql)
    for k in range(len(parked) - 1, -1, -1):
        sql = sql.replace(f"\x00{k}\x00", parked[k])
    return sql


def render(name: str) -> str:
    return expand(SQL_FILES[name].read_text())


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has a ``.sql`` file."""
    return {name: render(name) for name in sorted(SQL_FILES) if not name.startswith("_")}
