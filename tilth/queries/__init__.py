"""Entry points for every report, job, stream and model, with the signature ``(spark, folder) -> DataFrame``.

``folder`` contains a dataset (see ``tilth.dataset``); reports that need only the star schema also
accept a warehouse. The folder is never modified: jobs and streams run in full but write to a scratch
warehouse, so they can be used to dry-run source data before loading it.

``sql/<name>.sql`` is a minimal reference implementation of the function with that name, in DuckDB's
dialect. The tests compare each function with its reference SQL. The SQL checks for NaN by string
comparison, because DuckDB may infer from Parquet statistics that a column contains no NaNs.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

_SQL_DIR = resources.files(__name__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_statement(name: str) -> str:
    """Load a query's SQL, prepending its ``-- uses:`` dependencies (``_<name>.sql``) as CTEs."""
    ctes: dict[str, str] = {}

    def read_sql(file_name: str) -> str:
        sql = (_SQL_DIR / f"{file_name}.sql").read_text(encoding="utf-8")
        for cte_name in " ".join(_USES_PATTERN.findall(sql)).split():
            ctes.setdefault(cte_name, read_sql(f"_{cte_name}"))
        return sql

    body = read_sql(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{body})" if cte_definitions else body
    )
