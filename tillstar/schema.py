"""Field definitions for sales records and table definitions for the star schema."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A sales record field, with its parsed data type and the entity it describes."""

    name: str
    type: str
    entity: str


# The 50 fields of an export, in file order. Within an entity this is also the order in which
# attributes are hashed, so reordering fields changes business keys.
FIELDS = (
    Field("source_row_id", "int", "sale"),
    Field("customer_first_name", "string", "customer"),
    Field("customer_last_name", "string", "customer"),
    Field("customer_age", "int", "customer"),
    Field("customer_email", "string", "customer"),
    Field("customer_country", "string", "customer"),
    Field("customer_postal_code", "string", "customer"),
    Field("customer_pet_type", "string", "customer"),
    Field("customer_pet_name", "string", "customer"),
    Field("customer_pet_breed", "string", "customer"),
    Field("seller_first_name", "string", "seller"),
    Field("seller_last_name", "string", "seller"),
    Field("seller_email", "string", "seller"),
    Field("seller_country", "string", "seller"),
    Field("seller_postal_code", "string", "seller"),
    Field("product_name", "string", "product"),
    Field("product_category", "string", "product"),
    Field("product_price", "double", "product"),
    Field("product_quantity", "int", "product"),
    Field("sale_date", "date", "sale"),
    Field("sale_customer_id", "int", "sale"),
    Field("sale_seller_id", "int", "sale"),
    Field("sale_product_id", "int", "sale"),
    Field("sale_quantity", "int", "sale"),
    Field("sale_total_price", "double", "sale"),
    Field("store_name", "string", "store"),
    Field("store_location", "string", "store"),
    Field("store_city", "string", "store"),
    Field("store_state", "string", "store"),
    Field("store_country", "string", "store"),
    Field("store_phone", "string", "store"),
    Field("store_email", "string", "store"),
    Field("pet_category", "string", "product"),
    Field("product_weight", "double", "product"),
    Field("product_color", "string", "product"),
    Field("product_size", "string", "product"),
    Field("product_brand", "string", "product"),
    Field("product_material", "string", "product"),
    Field("product_description", "string", "product"),
    Field("product_rating", "double", "product"),
    Field("product_reviews", "int", "product"),
    Field("product_release_date", "date", "product"),
    Field("product_expiry_date", "date", "product"),
    Field("supplier_name", "string", "supplier"),
    Field("supplier_contact", "string", "supplier"),
    Field("supplier_email", "string", "supplier"),
    Field("supplier_phone", "string", "supplier"),
    Field("supplier_address", "string", "supplier"),
    Field("supplier_city", "string", "supplier"),
    Field("supplier_country", "string", "supplier"),
)

FIELD_TYPES = {field.name: field.type for field in FIELDS}
FIELD_NAMES = tuple(FIELD_TYPES)
PARSED_FIELDS = tuple(field.name for field in FIELDS if field.type != "string")

# Maps alternative CSV header names to canonical field names.
HEADER_ALIASES = {"id": "source_row_id"}


def typed_ddl(field_names: Iterable[str]) -> str:
    """Return a DDL schema string for the given fields, using their parsed types."""
    return ", ".join(f"{name} {FIELD_TYPES[name]}" for name in field_names)


@dataclass(frozen=True)
class Entity:
    """A business entity involved in a sale, with its own dimension table.

    A dimension *member* is a distinct combination of attribute values, regardless of its source
    system ID: a product whose price changes becomes a new member.

    ``length_prefixed`` prevents business key collisions when values contain ``||`` or ``__NULL__``.
    Every such key differs from its default form, so a dimension must not mix the two encodings.
    """

    name: str
    length_prefixed: bool = False

    @property
    def attributes(self) -> list[str]:
        return [field.name for field in FIELDS if field.entity == self.name]

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    @property
    def business_key(self) -> str:
        """The name of the business key column, which holds the hash of the attributes."""
        return f"{self.name}_bk"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"


CUSTOMER = Entity("customer")
SELLER = Entity("seller")
PRODUCT = Entity("product")
STORE = Entity("store")
SUPPLIER = Entity("supplier")
ENTITIES = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
SURROGATE_KEYS = tuple(entity.key for entity in ENTITIES)
BUSINESS_KEYS = tuple(entity.business_key for entity in ENTITIES)

# Fields stored directly in the fact table.
SOURCE_IDS = ("source_row_id", "sale_customer_id", "sale_seller_id", "sale_product_id")
MEASURES = ("sale_quantity", "sale_total_price")

RAW_LAYER = "raw"
STAR_LAYER = "dwh"
REPORT_LAYER = "reports"

RAW_TABLE = "raw_sales"
FACT_TABLE = "fact_sales"
DATE_TABLE = "dim_date"
STAR_TABLES = (DATE_TABLE, *(entity.table for entity in ENTITIES), FACT_TABLE)

# Schema of a sales feed record: already split into fields, which are still unparsed strings.
RECORD_DDL = "record_id bigint, received_at timestamp, " + ", ".join(
    f"{name} string" for name in FIELD_NAMES
)
