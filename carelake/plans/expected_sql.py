"""Load the ``.sql`` files that define the expected results of the named queries.

They run on DuckDB with the input tables as views and share no code with the Spark jobs, so tests
can compare the two implementations. A ``-- uses: a, b`` directive makes the results of other files
available as CTEs.
"""

import re
from pathlib import Path

PLANS_FOLDER = Path(__file__).parent
USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*folders: Path) -> dict[str, str]:
    """Return a self-contained statement per ``.sql`` file under ``folders``, keyed by file stem."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in sorted(folder.rglob("*.sql"))
    }

    def build_statement(name: str) -> str:
        deps = [
            dep
            for line in USES_DIRECTIVE_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        if not deps:
            return sql_by_name[name]
        ctes = ",\n".join(f"{dep} AS (\n{build_statement(dep)})" for dep in deps)
        return f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})\n"

    return {name: build_statement(name) for name in sql_by_name}
