"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

These statements share no code with the Spark jobs and favour brute force over speed, so the tests
use them as an independent oracle. A file declares its dependencies in header comments such as
``-- uses: a, b as c``, where ``b`` replaces ``c`` in all later references. Files in ``steps`` are
shared CTEs, or cover only the deterministic part of a result that may otherwise vary.
"""

import re
from importlib.resources import files


def has_equivalent_sql(query: str) -> bool:
    return (files(__name__) / f"{query}.sql").is_file()


def load_equivalent_sql(name: str) -> str:
    """Build a self-contained statement for a query or step, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        file_stem, _, alias = reference.partition(" as ")
        if (alias or file_stem) in ctes:
            return
        folder = (
            files(__name__)
            if has_equivalent_sql(file_stem)
            else files(__name__) / "steps"
        )
        sql = (folder / f"{file_stem}.sql").read_text(encoding="utf-8")
        for line in re.findall("-- uses: (.+)", sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[alias or file_stem] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
