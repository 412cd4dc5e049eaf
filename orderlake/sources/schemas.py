"""Source definitions: schemas, with columns in file order, and business keys."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampType()
AMOUNT = DecimalType(10, 2)
DEGREES = DoubleType()
DATE = DateType()
FLAG = BooleanType()


def columns(**types: DataType) -> StructType:
    """Build a schema with all columns nullable, since source data is validated after loading."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Source:
    """A dataset delivered by the source system.

    Files land as `NAME-DELIVERY-PART.csv`, and their history is stored in the `raw_NAME` table.
    For a `batched` source, that table adds `record_no` (arrival order) and `batch_no` (the delivery
    batch). A later record supersedes earlier records with the same key.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    batched: bool = False
    bronze_name: str | None = None

    @property
    def file_pattern(self) -> str:
        return f"{self.name}-*.csv"

    @property
    def bronze_table(self) -> str:
        return self.bronze_name or self.name

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_schema(self) -> StructType:
        if not self.batched:
            return self.schema
        return StructType(
            [*columns(record_no=BIGINT), *self.schema, *columns(batch_no=INT)]
        )


ORDERS = Source(
    "orders",
    columns(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    keys=("order_id",),
    batched=True,
)

CUSTOMERS = Source(
    "customers",
    columns(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    keys=("customer_id",),
    batched=True,
)

ITEMS = Source(
    "order_items",
    columns(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    keys=("order_id", "order_item_id"),
    batched=True,
)

PAYMENTS = Source(
    "order_payments",
    columns(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=AMOUNT,
    ),
    keys=("order_id", "payment_sequential"),
    batched=True,
)

REVIEWS = Source(
    "order_reviews",
    columns(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    keys=("review_id", "order_id"),
    batched=True,
)

# Numeric product attributes are exported as free text and parsed in the silver layer.
PRODUCTS = Source(
    "products",
    columns(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_length=TEXT,
        product_description_length=TEXT,
        product_photos_qty=TEXT,
        product_weight_g=TEXT,
        product_length_cm=TEXT,
        product_height_cm=TEXT,
        product_width_cm=TEXT,
    ),
    keys=("product_id",),
)

SELLERS = Source(
    "sellers",
    columns(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
    keys=("seller_id",),
)

GEOLOCATION = Source(
    "geolocation",
    columns(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DEGREES,
        geolocation_lng=DEGREES,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
)

TRANSLATIONS = Source(
    "category_translation",
    columns(product_category_name=TEXT, product_category_name_english=TEXT),
    keys=("product_category_name",),
    bronze_name="product_category_translation",
)

CSV_SOURCES = (
    ORDERS,
    CUSTOMERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    TRANSLATIONS,
)

# Both logs have at-least-once delivery: rows with the same key are exact duplicates.
CUSTOMER_FEED = Source(
    "customer_feed",
    columns(
        change_seq=BIGINT,
        customer_id=TEXT,
        op=TEXT,
        changed_at=TIME,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
        batch_no=INT,
    ),
    keys=("change_seq",),
)

WEB_EVENTS = Source(
    "web_events",
    columns(
        event_id=BIGINT,
        event_time=TIME,
        received_at=TIME,
        visitor_id=TEXT,
        customer_id=TEXT,
        event_type=TEXT,
        product_id=TEXT,
        order_id=TEXT,
        payload=TEXT,
    ),
    keys=("event_id",),
)

ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")
