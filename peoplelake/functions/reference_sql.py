"""The column rules of ``peoplelake.functions`` written as DuckDB SQL.

They are used only to state, in plain SQL over the same Parquet tables, what
a job must return, so tests can compare the Spark result with an
independent engine. Each helper takes a SQL expression and returns one.

DuckDB differs from Spark in ways these helpers absorb: its ``TRY_CAST``
rounds ``'1.9'`` to 2 and accepts ``'1e2'`` as an integer, so the patterns
come first; it rounds when casting a double to an integer, so ``trunc`` comes
first; and its ``upper('ß')`` is ``'ẞ'`` where Spark gives ``'SS'``.
"""

from __future__ import annotations

INT_RE = "[+-]?[0-9]+"
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
FLOAT_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
MDY_RE = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})"
ISO_RE = "([0-9]{4})-([0-9]{2})-([0-9]{2})"
COMPACT_RE = "([0-9]{4})([0-9]{2})([0-9]{2})"


def upper(x: str) -> str:
    return f"upper(replace({x}, 'ß', 'SS'))"


def norm(x: str) -> str:
    return upper(f"trim({x})")


def blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}) = '')"


def fold(x: str) -> str:
    return f"lower(rtrim({x}))"


def fill_category(x: str) -> str:
    return f"CASE WHEN {blank(x)} THEN 'UNKNOWN' ELSE {norm(x)} END"


def person_name(x: str) -> str:
    pos = f"strpos({x}, ',')"
    after = f"substring({x}, {pos} + 1, length(rtrim({x})))"
    before = f"substring({x}, 1, {pos} - 1)"
    swapped = upper(f"ltrim({after}) || ' ' || ltrim({before})")
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {pos} > 0 THEN {swapped} ELSE {norm(x)} END"


def int_key(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '{INT_RE}') THEN TRY_CAST(trim({x}) AS INTEGER) END"


def numeric_text(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '{FLOAT_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END"


def float_key(x: str) -> str:
    return f"TRY_CAST(trunc({numeric_text(x)}) AS INTEGER)"


def decimal_measure(x: str, precision: int, scale: int) -> str:
    t = f"DECIMAL({precision},{scale})"
    return (f"COALESCE(CASE WHEN regexp_full_match(trim({x}), '{DECIMAL_RE}') "
            f"THEN TRY_CAST(trim({x}) AS {t}) END, CAST(0 AS {t}))")


def int_measure(x: str) -> str:
    return f"COALESCE({int_key(x)}, 0)"


def date_text(x: str) -> str:
    t = f"trim({x})"
    y = f"regexp_extract({t}, '{MDY_RE}', 3)"
    year = (f"(CASE WHEN length({y}) = 4 THEN CAST({y} AS INTEGER) "
            f"WHEN CAST({y} AS INTEGER) < 50 THEN 2000 + CAST({y} AS INTEGER) "
            f"ELSE 1900 + CAST({y} AS INTEGER) END)")
    m = f"CAST(regexp_extract({t}, '{MDY_RE}', 1) AS INTEGER)"
    d = f"CAST(regexp_extract({t}, '{MDY_RE}', 2) AS INTEGER)"
    cy = f"CAST(regexp_extract({t}, '{COMPACT_RE}', 1) AS INTEGER)"
    cm = f"CAST(regexp_extract({t}, '{COMPACT_RE}', 2) AS INTEGER)"
    cd = f"CAST(regexp_extract({t}, '{COMPACT_RE}', 3) AS INTEGER)"
    return (f"(CASE WHEN regexp_full_match({t}, '{MDY_RE}') THEN try(make_date({year}, {m}, {d})) "
            f"WHEN regexp_full_match({t}, '{ISO_RE}') THEN TRY_CAST({t} AS DATE) "
            f"WHEN regexp_full_match({t}, '{COMPACT_RE}') THEN try(make_date({cy}, {cm}, {cd})) END)")


def decode_status(code: str, fallback: str) -> str:
    return (f"CASE WHEN {code} IN (1, 2, 3) THEN 'ACTIVE' WHEN {code} = 4 THEN 'TERMINATED FOR CAUSE' "
            f"WHEN {code} = 5 THEN 'VOLUNTARILY TERMINATED' ELSE {fallback} END")


def max_folded(x: str) -> str:
    """MAX by fold, smallest spelling among equals, NULLs ignored."""
    return f"first({x} ORDER BY {fold(x)} DESC, {x} ASC) FILTER (WHERE {x} IS NOT NULL)"


def strict_int(x: str) -> str:
    return f"CAST(nullif(trim({x}), '') AS INTEGER)"
