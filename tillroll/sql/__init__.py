"""Reference SQL of queries, written for DuckDB over the same tables
(registered as views under their table names).  Each file states what one
query returns, and the tests compare the two.

Reports read the result they are built on by its name.  Those results have no SQL;
whoever runs such a statement registers them first.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

# Results that statements read by name.
RESULTS = ("fmcg_product_scope", "basket_lines", "basket_lines_distinct_scope", "customer_segments", "purchasing_report", "product_margin")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


def reads(name: str) -> list[str]:
    """The results that a statement reads besides the input tables."""
    text = load(name)
    return [r for r in RESULTS if r != name and re.search(rf"\b(FROM|JOIN)\s+{r}\b", text)]


def over_tables() -> dict[str, str]:
    """The statements that read input tables alone."""
    return {name: load(name) for name in names() if not reads(name)}
