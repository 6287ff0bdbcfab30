"""Enrich facts with company and brand columns from the published product master."""

from __future__ import annotations

from pyspark.sql.functions import expr

from routebook.masters.products import product_master
from routebook.operators.grouping import aggregate_by_key
from routebook.operators.lookups import Lookup, active, optional
from routebook.sources import Sources

BRAND_COLUMNS = ("company_code", "company_name", "brand_code", "brand_name")


def with_brand(src: Sources, *, active_only: bool) -> Lookup:
    """Return a deduplicated company and brand lookup joined on ``product_id``.

    If facts are loaded without the master tables, the columns are null.
    """
    if not src.masters:
        return lambda df: df.withColumns(
            dict.fromkeys(BRAND_COLUMNS, expr("string(NULL)"))
        )
    skus = src.masters(product_master.name)
    skus = active(skus) if active_only else skus
    brands = aggregate_by_key(skus, ["instance", "product_id", *BRAND_COLUMNS])
    return optional(brands, "product_id", *BRAND_COLUMNS)
