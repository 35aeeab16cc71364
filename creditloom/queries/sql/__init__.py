"""DuckDB SQL reference implementations of the queries with exact results.

These statements are not optimised for scale. They define the expected results that the tests
compare the Spark jobs against. ``<name>.sql`` references source tables by name and declares its
dependencies on other statements in a ``-- uses:`` line.
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    files = [entry.name for entry in resources.files(__name__).iterdir()]
    return sorted(file.removesuffix(".sql") for file in files if file.endswith(".sql"))


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split():
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
