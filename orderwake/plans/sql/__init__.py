"""Equivalent DuckDB SQL for the queries, used to validate the Spark jobs independently.

`<name>.sql` corresponds to the query of that name. It may reference the CTEs in `shared/` and call
the `MACROS` below as `$name(argument)`. The SQL favours readability over performance.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{3}(\d{3})?)?)?)?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"
)

# `?1` is the placeholder for the macro argument.
MACROS = {
    "amount": r"""CASE WHEN regexp_full_match(?1, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
        THEN CAST(?1 AS DECIMAL(18, 2)) END""",
    "quantity": "CASE WHEN regexp_full_match(?1, '-?[0-9]{1,9}') THEN CAST(?1 AS INTEGER) END",
    "written_day": f"""CASE WHEN regexp_full_match(?1, '{_TIMESTAMP_PATTERN}') AND ?1 >= '0001'
        THEN TRY_CAST(left(?1, 10) AS DATE) END""",
    "day": """nullif($written_day(?1)
        + CAST(coalesce(TRY_CAST(substr(?1, 12, 2) AS INTEGER), 0) + 7 >= 24 AS INTEGER),
        DATE '10000-01-01')""",
    "integer": "CASE WHEN json_type(?1) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(?1 AS BIGINT) END",
    "string": "CASE WHEN json_type(?1) = 'VARCHAR' THEN json_extract_string(?1, '$') END",
    "is_object": "coalesce(json_type(?1) = 'OBJECT', false)",
    "total": "CAST(coalesce(sum(?1), 0) AS DECIMAL(38, 2))",
}


def _expand_macros(sql: str) -> str:
    def expand(match: re.Match) -> str:
        return f"({_expand_macros(MACROS[match[1]]).replace('?1', f'({match[2]})')})"

    return re.sub(r"\$(\w+)\(([^()]*)\)", expand, sql)


def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text().strip() for path in sorted(folder.glob("*.sql"))
    }


def build_standalone_sql(sql: str) -> str:
    """Expand `sql` into one statement over the base tables, including the shared CTEs it uses."""
    shared_ctes = _read_sql_files(_FOLDER / "shared")
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in shared_ctes and name not in ctes:
                collect_dependencies(shared_ctes[name])
                ctes[name] = shared_ctes[name]

    collect_dependencies(sql)
    ctes["result"] = sql
    cte_sql = ",\n".join(f"{name} AS (\n{query}\n)" for name, query in ctes.items())
    return _expand_macros(f"WITH {cte_sql}\nSELECT * FROM result")


def load_equivalent_sql() -> dict[str, str]:
    """Return the equivalent SQL statements, keyed by query name."""
    return {
        name: build_standalone_sql(sql)
        for name, sql in _read_sql_files(_FOLDER).items()
    }
