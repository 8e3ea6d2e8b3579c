"""Explicit schemas for the sources and the raw layer. Schema inference is never used."""

CUSTOMER_SCHEMA = {
    "customer_id": "bigint",
    "customer_name": "string",
    "tax_id": "string",
    "email": "string",
    "city": "string",
    "state_code": "string",
    "signup_date": "string",
    "segment": "string",
}
PRODUCT_SCHEMA = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "list_price": "string",
    "active": "string",
}
ORDER_ITEM_SCHEMA = {
    "item_id": "bigint",
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "item_ts": "string",
    "quantity": "bigint",
    "unit_price": "string",
}
ORDER_SCHEMA = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "quantity": "bigint",
    "unit_price": "string",
    "status": "string",
    "order_ts": "string",
    "updated_at": "string",
}
OFFER_SCHEMA = {
    "product_name": "string",
    "store": "string",
    "category": "string",
    "price": "double",
    "stock_status": "string",
}
FEED_RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "pull_id": "bigint",
    "page_no": "int",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
PRICE_PAGE_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp",
    "html": "string",
}
LINEAGE_SCHEMA = {"ingestion_date": "date", "run_id": "string"}

# Raw table schemas, excluding lineage columns.
RAW_SCHEMAS = {
    "raw_customers": CUSTOMER_SCHEMA,
    "raw_products": PRODUCT_SCHEMA,
    "raw_order_items": ORDER_ITEM_SCHEMA,
    "raw_orders": ORDER_SCHEMA,
    "raw_competitor_prices": OFFER_SCHEMA,
}
RAW_TABLES = tuple(RAW_SCHEMAS)

# Maps each raw table replicated from the source database to its extract.
DATABASE_EXTRACTS = {
    "raw_customers": "src_customers",
    "raw_products": "src_products",
    "raw_order_items": "src_order_items",
}

# Default source table name for each extract; can be overridden per reader.
DATABASE_TABLES = {
    "src_customers": "customers",
    "src_products": "products",
    "src_order_items": "order_items",
}

TABLE_SCHEMAS = {
    **{
        extract: RAW_SCHEMAS[raw_table]
        for raw_table, extract in DATABASE_EXTRACTS.items()
    },
    "order_feed_pages": FEED_RESPONSE_SCHEMA,
    "price_pages": PRICE_PAGE_SCHEMA,
    **{raw_table: schema | LINEAGE_SCHEMA for raw_table, schema in RAW_SCHEMAS.items()},
}


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
