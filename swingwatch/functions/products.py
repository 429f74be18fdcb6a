"""Classification of insurance products by product group and by segment.

Every product has a product group, because unknown ones fall back to a default. Only the products
listed below have a segment, so a report's segments may not add up to the overall total.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from swingwatch.functions import ColumnOrName, as_column

CategoryMapping = Mapping[str, Sequence[str]]

# Products by line of business.
SEGMENTS: CategoryMapping = {
    "Medical": ("Group Health", "Claim Settlement (PPN)", "Medicare Pricing Solutions"),
    "Dental": ("Dental",),
    "WC": ("Workers Comp",),
}

# Products by product group, and the fallback group for unlisted products.
PRODUCT_GROUPS: CategoryMapping = {"Dental": ("Dental",), "WC": ("Workers Comp",)}
DEFAULT_PRODUCT_GROUP = "Group Health"


def recode(
    label: ColumnOrName, categories: CategoryMapping, default: str | None = None
) -> Column:
    """Map a label to the first category with an exact match, or to ``default`` if there is none."""
    label = as_column(label)
    matches = [
        F.when(label.isin(*members), name) for name, members in categories.items()
    ]
    return F.coalesce(*matches, F.lit(default).cast("string"))


def product_group(product: ColumnOrName = "product") -> Column:
    """Map a product to its product group. Never null."""
    return recode(product, PRODUCT_GROUPS, DEFAULT_PRODUCT_GROUP)


def segment(
    product: ColumnOrName = "product", segments: CategoryMapping = SEGMENTS
) -> Column:
    """Map a product to its line of business, or to null if it has none."""
    return recode(product, segments)
