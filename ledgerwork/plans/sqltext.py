"""Helpers that spell the load rules as DuckDB SQL text.

The reports' reference statements are written against the raw extracts, so
each one starts from the same staged-and-deduplicated tables as the Spark
loads. These helpers keep that SQL in one place.
"""

from __future__ import annotations

from ledgerwork.settings import DEFAULT_AS_OF, DEFAULT_LOAD_TIME, NA_TOKENS
from ledgerwork.sources.specs import ExtractSpec

AS_OF_SQL = f"DATE '{DEFAULT_AS_OF.isoformat()}'"
LOAD_TIME_SQL = f"TIMESTAMP '{DEFAULT_LOAD_TIME:%Y-%m-%d %H:%M:%S}'"
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"


def staged(spec: ExtractSpec, source: str | None = None) -> str:
    """SELECT of the staged columns of an extract (renamed, tokens to NULL)."""
    back = {dst: src for src, dst in spec.renames.items()}
    cols = []
    for name, typ in spec.columns:
        src = back.get(name, name)
        if src == "IP Address":
            src = "IPAddress"
        expr = f'"{src}"'
        if typ == "string" and spec.missing == "tokens":
            expr = na(expr)
        cols.append(f"{expr} AS {name}")
    return f"SELECT {', '.join(cols)} FROM {source or spec.name}"


def dedup(spec: ExtractSpec, order_by: tuple[str, ...] = (), source: str | None = None) -> str:
    """One row per non-NULL key: first by order_by, then all columns, NULLs last.

    ``source`` replaces the staged extract with another SELECT of the same columns.
    """
    others = [c for c in spec.names if c != spec.key and c not in order_by]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in (*order_by, *others))
    cols = ", ".join(spec.names)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {spec.key} "
        f"ORDER BY {order}) AS rn__ FROM ({source or staged(spec)}) WHERE {spec.key} IS NOT NULL) "
        f"WHERE rn__ = 1"
    )


def years(start: str, end: str) -> str:
    def fwd(a: str, b: str) -> str:
        return (f"(year({b}) - year({a}) - CASE WHEN month({b}) * 100 + day({b}) < "
                f"month({a}) * 100 + day({a}) THEN 1 ELSE 0 END)")
    return (f"CAST(CASE WHEN {end} >= {start} THEN {fwd(start, end)} "
            f"ELSE -{fwd(end, start)} END AS SMALLINT)")


def strict_date(c: str) -> str:
    return f"CAST(strptime({c}, '%Y-%m-%d') AS DATE)"


def strict_ts(c: str) -> str:
    return f"strptime({c}, '%Y-%m-%d %H:%M:%S')"


def with_loaded(body: str, **tables: str) -> str:
    """Prefix a statement with the loaded tables it reads, as CTEs.

    A body that starts with a comma continues the CTE list with its own.
    """
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
    body = body.lstrip()
    return f"WITH {ctes}{body}" if body.startswith(",") else f"WITH {ctes}\n{body}"
