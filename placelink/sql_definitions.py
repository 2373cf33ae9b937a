"""DuckDB SQL reference implementations of the jobs, used as an independent check on the Spark code.

Each ``sql`` folder contains simple, brute-force definitions for the adjacent code. A file can select from
another by name, which adds it as a CTE, or inline it as a subquery with ``${name parameter=value}``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path
from string import Template

DEFAULT_PARAMETERS = {"threshold": "0.9", "version": "1", "repaired": "false"}

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)([^}]*)\}")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlDefinitions:
    """SQL definitions loaded from this package and any additional folders."""

    def __init__(self, *folders: Path) -> None:
        paths = (
            path
            for folder in (Path(__file__).parent, *folders)
            for path in folder.rglob("*.sql")
        )
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(
        self, name: str, parameters: Mapping[str, str] = DEFAULT_PARAMETERS
    ) -> str:
        """Render a definition as a self-contained query over views of the standard tables."""
        ctes: dict[str, str] = {}

        def expand_sql(name: str, parameters: Mapping[str, str]) -> str:
            sql = Template(
                re.sub(r"(?m)^--.*\n", "", self._texts[name])
            ).safe_substitute(parameters)
            for relation in _RELATION_PATTERN.findall(sql):
                if relation in self and relation not in ctes:
                    ctes[relation] = expand_sql(relation, parameters)
            return _PLACEHOLDER_PATTERN.sub(
                lambda match: render_subquery(*match.groups(), parameters), sql
            )

        def render_subquery(
            name: str, arguments: str, parameters: Mapping[str, str]
        ) -> str:
            overrides = dict(argument.split("=") for argument in arguments.split())
            # A template shares this query's CTEs. A full query gets its own, since its inputs or settings differ.
            is_template = bool(overrides.keys() - DEFAULT_PARAMETERS.keys())
            return f"({(expand_sql if is_template else self.statement)(name, {**parameters, **overrides})})"

        body = expand_sql(name, parameters)
        cte_sql = ",\n".join(
            f"{relation} AS MATERIALIZED (\n{sql})" for relation, sql in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body
