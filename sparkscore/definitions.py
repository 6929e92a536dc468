"""Single-node reference SQL (DuckDB dialect) that defines each job's expected output for the tests.

A job's definition is ``sql/<job>.sql`` in the job's package. A ``${name}`` placeholder expands to
another file as a subquery, or to one of the constants below.
"""

from __future__ import annotations

import re
from importlib import resources

_CONSTANTS = {
    "INTEGER": "'[+-]?[0-9]+'",
    "DECIMAL": r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'",
    "NULL_WORDS": "'', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None'",
    "MEASURES": "util, age, late_30_59, debt_ratio, income, open_lines, late_90, real_estate, late_60_89, dependents",
    "PRECISION_RECALL_F1": (
        'tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall, '
        "2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"
    ),
}
_CONSTANTS["MEASURE_NAMES"] = re.sub(r"\w+", r"'\g<0>'", _CONSTANTS["MEASURES"])


def all_definitions() -> dict[str, str]:
    """Return all definitions by name, each as a self-contained query over views named after the tables."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("sparkscore.plans", "sparkscore.streaming")
        for file in (resources.files(package) / "sql").iterdir()
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda m: _CONSTANTS.get(m[1]) or f"(\n{expand(m[1])})",
            templates[name],
        )

    return {name: expand(name) for name in sorted(templates)}
