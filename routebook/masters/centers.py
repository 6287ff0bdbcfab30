"""Master datasets for sales centers and their managers, addresses and supplying plants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from routebook.codes import DIVISION_POSITION
from routebook.functions.text import find_first_keyword
from routebook.masters.dataset import master
from routebook.operators.expectations import not_null
from routebook.operators.lookups import active, enrich, optional, required
from routebook.sources import Sources

# Companies that own plants, in order of precedence. Plant names contain the owner's name.
PLANT_OWNERS = ("VELTRANO", "QUIMBRAL", "ZORVINA")


def division_managers(src: Sources) -> DataFrame:
    return src.app_users.filter(f"position_level = {DIVISION_POSITION}")


@master(not_null("center_code"))
def sales_center_master(src: Sources) -> DataFrame:
    """Return active centers with their division manager's position, legal entity and district.

    The division is resolved through the position hierarchy, from users at the center who report
    to a division-level position. There is one row per center and pair of position names. Centers
    with no user reporting to a division are excluded.
    """
    divisions = division_managers(src).select(
        "instance", "position_id", "position_name"
    )
    positions = src.app_users.selectExpr(
        "instance",
        "parent_position_id AS position_id",
        "position_name AS center_position",
        "sales_center_id",
    )
    center_cols = ("center_code", "center_name", "legal_entity_code")
    return (
        enrich(
            positions.distinct(),
            required(
                divisions.distinct(), "position_id", division_position="position_name"
            ),
            required(
                active(src.sales_centers),
                "sales_center_id",
                *center_cols,
                "district_id",
            ),
            optional(
                src.entries("LOCATION"),
                {"district_id": "lov_id"},
                location_code="lov_code",
            ),
        )
        .select(
            "instance",
            "division_position",
            "center_position",
            *center_cols,
            "location_code",
        )
        .distinct()
    )


@master(not_null("center_code"))
def sales_center_addresses(src: Sources) -> DataFrame:
    """Return the active addresses of active centers.

    One row per address of any type. Addresses are neither normalized nor
    deduplicated.
    """
    centers = active(src.table("sales_centers"))
    return active(centers.select("instance", "center_code", inline("addresses"))).drop(
        "active"
    )


def plant_links(src: Sources) -> DataFrame:
    """Return active links from centers to active plants, with the plant code and name."""
    plants = active(src.entries("PLANT"))
    return enrich(
        active(src.links("CENTER_PLANT")),
        required(plants, "lov_id", plant_code="lov_code", plant_name="lov_name"),
    )


@master(not_null("center_code"))
def plant_center_map(src: Sources) -> DataFrame:
    """Map each active center to its supplying plants and the companies that own them.

    The source has no owner column, so the owner is derived from the plant name and is null if
    the name contains no known owner.
    """
    owner = find_first_keyword("plant_name", PLANT_OWNERS)
    return (
        enrich(
            plant_links(src),
            required(
                active(src.sales_centers),
                "sales_center_id",
                "center_code",
                "center_name",
            ),
        )
        .select(
            "instance",
            "center_code",
            "center_name",
            "plant_code",
            "plant_name",
            owner.substr(1, 3).alias("company_code"),
            owner.alias("company_name"),
        )
        .distinct()
    )
