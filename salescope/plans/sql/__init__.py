"""Plain-SQL statements of what the exact queries return, for checking.

Each ``<query>.sql`` file states a query's result in portable SQL over the
source tables (as views named after them), independent of the Spark plan
that computes it. Two placeholders keep the files short:

* ``{{sales_enriched}}`` inlines ``sales_enriched.sql`` (the enriched lines),
  and ``{{fact_sales}}``, ``{{dim_date}}`` and ``{{star}}`` the star model's parts,
  and the name of any of ``INLINED`` that query's result;
* ``{{ratio:NUM|DEN}}`` is ``round(NUM / DEN, 2)`` with halves away from zero,
  computed in exact integer arithmetic on cents, null when DEN is 0 or null.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
INLINED = ("customer_dim_history", "monthly_revenue_anomalies", "order_status_apply", "upload_ingest", "incremental_sales_merge")

_RATIO = re.compile(r"\{\{ratio:(.*?)\|(.*?)\}\}", re.S)


def _ratio_sql(num: str, den: str) -> str:
    n = f"CAST(round(({num}) * 100) AS HUGEINT)"
    d = f"CAST(round(({den}) * 100) AS HUGEINT)"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * 100 + abs({d})) // (2 * abs({d}))) "
            f"AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END)")


def expand(text: str) -> str:
    for other in INLINED:
        text = text.replace(f"{{{{{other}}}}}", load_raw(other))
    text = text.replace("{{star}}", load_raw("_star"))
    text = text.replace("{{fact_sales}}", load_raw("_fact_sales"))
    text = text.replace("{{dim_date}}", load_raw("_dim_date"))
    text = text.replace("{{sales_enriched}}", load_raw("sales_enriched"))
    return _RATIO.sub(lambda m: _ratio_sql(m.group(1), m.group(2)), text)


def load_raw(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def load(name: str) -> str:
    """The expanded SQL text of one query."""
    return expand(load_raw(name))


def available() -> list[str]:
    """Names of the queries that have a SQL statement (helpers excluded)."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_")
                  and p.stem != "sales_enriched") + ["sales_enriched_build"]


def statements() -> dict[str, str]:
    out = {}
    for name in available():
        out[name] = load("sales_enriched") if name == "sales_enriched_build" else load(name)
    return out
