"""Reference SQL (DuckDB dialect) stating what some jobs return, stored beside each job's code."""

from __future__ import annotations

from importlib import resources

REFERENCE_SQL = {
    "clean_user_items": ("ludica.plans", "clean_user_items.sql"),
    "top_collectors": ("ludica.plans", "top_collectors.sql"),
    "top_items_by_playtime": ("ludica.plans", "top_items_by_playtime.sql"),
    "incomplete_catalog_rows": ("ludica.plans", "incomplete_catalog_rows.sql"),
    "peak_concurrent_players": ("ludica.plans", "peak_concurrent_players.sql"),
    "playtime_between_exports": ("ludica.plans", "playtime_between_exports.sql"),
    "dot_product_top_k": ("ludica.operators", "dot_product_top_k.sql"),
}


def reference_sql(name: str) -> str:
    package, file = REFERENCE_SQL[name]
    return resources.files(package).joinpath(file).read_text(encoding="utf-8")
