"""Reference SQL for each query, used as documentation and for cross-checking in DuckDB.

A query's SQL is stored in ``sql/<query name>.sql`` next to its module. The statements join, pair
and rank in the most direct way, without the library's scalability optimizations. They may use the
input tables and the CTEs in ``operators/sql/parsed_inputs.sql``, which are prepended to any
statement that references one.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PARSED_INPUTS = Path(__file__).parent / "operators" / "sql" / "parsed_inputs.sql"


def plain_sql(query: Callable) -> str | None:
    """Return the complete SQL statement for ``query``, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    statement = sql_path.read_text(encoding="utf-8")
    cte_names = re.findall(
        r"(\w+) AS \($", _PARSED_INPUTS.read_text(encoding="utf-8"), re.M
    )
    is_standalone = set(cte_names).isdisjoint(re.findall(r"\w+", statement))
    return statement if is_standalone else prepend_input_ctes(statement)


def prepend_input_ctes(statement: str) -> str:
    """Prefix ``statement`` with the CTEs that parse the input tables."""
    return (
        f"{_PARSED_INPUTS.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
    )
