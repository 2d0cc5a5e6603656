"""Table layouts of the feeds, staging tables, dimensions, fact and marts."""

from __future__ import annotations

# Business columns of an order line, in feed order.
ORDER_TEXT_COLUMNS = [
    "order_id", "customer_id", "order_date", "ship_date", "ship_mode", "product_id",
    "product_name", "category", "sub_category", "sales", "quantity", "discount", "profit",
    "city", "state", "country", "region",
]
ORDER_FILE_COLUMNS = ["source_file", "line_no", "landed_at"]

CUSTOMER_TEXT_COLUMNS = ["customer_id", "customer_name", "segment"]

# Character limits of the staging columns; product_name has none.
ORDER_LIMITS = {
    "order_id": 50, "customer_id": 50, "ship_mode": 50, "product_id": 50, "category": 50,
    "sub_category": 50, "region": 50, "order_date": 30, "ship_date": 30,
    "city": 100, "state": 100, "country": 100,
}
CUSTOMER_LIMITS = {"customer_id": 50, "customer_name": 150, "segment": 50}

# Segments the business recognises, in the order they are listed.
DEFAULT_SEGMENTS = ["Retail", "Business", "Wholesale", "Public Sector"]

STAGED_ORDER_SCHEMA = (
    "order_id string, customer_id string, order_date string, ship_date string, ship_mode string, "
    "product_id string, product_name string, category string, sub_category string, "
    "sales decimal(12,2), quantity int, discount decimal(5,2), profit decimal(12,2), "
    "city string, state string, country string, region string, _loaded_at timestamp_ntz, "
    "_source_file string"
)
STAGED_CUSTOMER_SCHEMA = (
    "customer_id string, customer_name string, segment string, _loaded_at timestamp_ntz"
)
DIM_DATE_SCHEMA = (
    "date_key int, full_date date, year int, quarter int, month int, month_name string, "
    "week int, day_of_week int, day_name string, is_weekend boolean"
)
DIM_CUSTOMER_SCHEMA = (
    "customer_key bigint, customer_id string, customer_name string, segment string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)
DIM_PRODUCT_SCHEMA = (
    "product_key bigint, product_id string, product_name string, category string, "
    "sub_category string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)
DIM_GEOGRAPHY_SCHEMA = "geo_key bigint, city string, state string, country string, region string"
FACT_COLUMNS = [
    "sale_key", "order_id", "order_date_key", "ship_date_key", "customer_key", "product_key",
    "geo_key", "ship_mode", "quantity", "sales", "discount", "profit", "_loaded_at", "_load_date",
]
FACT_SCHEMA = (
    "sale_key bigint, order_id string, order_date_key int, ship_date_key int, customer_key bigint, "
    "product_key bigint, geo_key bigint, ship_mode string, quantity int, sales decimal(12,2), "
    "discount decimal(5,2), profit decimal(12,2), _loaded_at timestamp_ntz, _load_date date"
)
LOAD_LOG_SCHEMA = (
    "batch_date date, lines bigint, loaded boolean, reasons array<string>, facts bigint, "
    "dropped_unknown_customer bigint"
)

# Failure codes of a batch, in the order a report lists them.
FAILURE_CODES = [
    "customer_conflict", "empty_fact", "invalid_date", "invalid_value", "negative_sales",
    "product_conflict",
]
