"""Reference SQL for the warehouse jobs, written independently of the DataFrame code.

Each query has a ``sql/<name>.sql`` file holding a single SELECT over the six bronze tables,
registered under their own names.  The silver, gold and report relations it builds on are named
subqueries in ``sql/warehouse.sql``; :func:`reference_sql` prepends them, so every query is one
self-contained statement that any SQL engine with DuckDB's dialect can run.  Queries over the raw
feed delivery (first line ``-- source: feeds``) also get the feed parsing of ``sql/feeds.sql``;
with ``-- source: feeds, chain`` the silver and gold relations are built from the parsed feeds
instead of the bronze tables.  The tests compare each job's result with its reference query over
the same tables.
"""

from __future__ import annotations

from datetime import date
from importlib import resources

_SQL_DIR = resources.files("saleshouse.plans") / "sql"
_SHARED = "warehouse"
_FEEDS = "feeds"
_BRONZE = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]


def reference_names() -> list[str]:
    names = [p.name[:-4] for p in _SQL_DIR.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in (_SHARED, _FEEDS))


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str, as_of: date | None = None) -> str:
    """The complete reference statement for ``name``; ``as_of`` pins the business date."""
    shared = _read(_SHARED)
    if as_of is not None:
        shared = shared.replace("SELECT current_date AS as_of", f"SELECT DATE '{as_of.isoformat()}' AS as_of")
    text = _read(name)
    source = text.splitlines()[0] if text.startswith("-- source:") else ""
    if "chain" in source:
        for table in _BRONZE:
            shared = shared.replace(f"FROM {table}\n", f"FROM feed_{table}\n")
    if "feeds" in source:
        shared = f"{_read(_FEEDS).rstrip()},\n{shared}"
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {shared},\n{body[5:]}"
    return f"WITH {shared}\n{body}"
