"""DuckDB statements of what the layer and report queries return.

Each ``.sql`` file under ``ledgerline/operators/sql`` states one query over the raw
tables (registered as views under their own names) or over other queries by name.
``oracle_queries`` inlines those dependencies as common table expressions so every
statement runs on its own. The statements use integer arithmetic for half-up
rounding, so they state the exact decimal results independently of Spark.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGE = "ledgerline.operators.sql"

# Which named queries each statement reads besides the raw tables.
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "sales_enriched": ("silver_sales_fact", "silver_products", "silver_product_category", "silver_customers"),
    "revenue_by_category_monthly": ("sales_enriched",),
    "revenue_edge_cases": ("sales_enriched",),
    "customer_segments": ("sales_enriched", "silver_customers"),
    "payment_analysis": ("sales_enriched",),
    "flagged_orders": ("sales_enriched",),
    "seasonal_patterns": ("sales_enriched",),
    "daily_revenue": ("sales_enriched",),
    "customer_lifetime_cohorts": ("sales_enriched",),
    "subcategory_cross_sell": ("sales_enriched",),
    "reorder_report": ("silver_sales_fact", "silver_product_category"),
    "supplier_profit_report": ("silver_sales_fact", "silver_product_category"),
    "category_name_normalisation_audit": ("silver_sales_fact",),
}


def statement(name: str) -> str:
    """The body of ``<name>.sql`` without comment lines."""
    text = resources.files(_SQL_PACKAGE).joinpath(f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(_SQL_PACKAGE).iterdir() if p.name.endswith(".sql"))


def _ordered_dependencies(name: str) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        for dep in DEPENDENCIES.get(n, ()):
            visit(dep)
            if dep not in seen:
                seen.append(dep)

    visit(name)
    return seen


def standalone(name: str) -> str:
    """``<name>.sql`` with every query it reads inlined as a CTE."""
    body = statement(name)
    deps = _ordered_dependencies(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{statement(d)}\n)" for d in deps)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {name: standalone(name) for name in available()}
