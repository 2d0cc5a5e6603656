"""A warehouse small enough to check by hand: a two-line order, a loss, zero sales,
an unknown customer and a customer with no orders.  All names are made up for the test."""

import datetime as dt

ORDER_COLUMNS = ("order_id customer_id order_date ship_date ship_mode product_id product_name category "
                 "sub_category sales quantity discount profit city state country region").split()
ORDERS = [
    "ORD-00001,CUST-0001,2023-01-15,2023-01-17,Cargo Bike,PROD-0001,Moth Lamp,Lighting,Lamps,200.00,2,0.10,40.00,Lowmere,Fennshire,Averland,West",
    "ORD-00001,CUST-0001,2023-01-15,2023-01-17,Cargo Bike,PROD-0001,Moth Lamp,Lighting,Lamps,100.00,1,0.00,10.00,Lowmere,Fennshire,Averland,West",
    "ORD-00002,CUST-0001,2023-02-01,2023-02-06,Parcel Van,PROD-0002,Oak Bench,Garden,Benches,150.00,3,0.20,-15.00,Hartby,Ostmark,Averland,East",
    "ORD-00003,CUST-0002,2023-02-04,2023-02-05,Runner,PROD-0003,Tall Mug,Kitchen,Mugs,0.00,1,1.00,0.00,Hartby,Ostmark,Averland,East",
    "ORD-00004,CUST-9999,2023-02-04,2023-02-11,River Barge,PROD-0004,Soup Bowl,Kitchen,Bowls,50.00,5,0.00,5.00,Sunport,Calmar,Averland,South",
]
CUSTOMERS = [("CUST-0001", "Ada Reed", "Private"), ("CUST-0002", "Ben Ito", "Trade"),
             ("CUST-0003", "Cy Moss", "Studio")]
ORDER_SCHEMA = ", ".join(f"{c} string" for c in ORDER_COLUMNS) + ", source_file string, line_no bigint, landed_at timestamp_ntz"
CUSTOMER_SCHEMA = "customer_id string, customer_name string, segment string, source_file string, line_no bigint, landed_at timestamp_ntz"
PRIOR_CUSTOMER_SCHEMA = ("customer_key bigint, customer_id string, customer_name string, segment string, "
                         "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
PRIOR_PRODUCT_SCHEMA = ("product_key bigint, product_id string, product_name string, category string, "
                        "sub_category string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
LANDED = dt.datetime(2023, 3, 1, 1, 30)


def order_rows(day="20230228", lines=ORDERS):
    return [tuple(l.split(",")) + (f"orders_{day}_s001.csv", i + 1, LANDED) for i, l in enumerate(lines)]


def customer_rows(day="20230228", rows=CUSTOMERS):
    return [r + (f"customers_{day}_s001.csv", i + 1, LANDED) for i, r in enumerate(rows)]


def feeds(spark, orders=None, customers=None):
    from tallyhouse.sources.feeds import Feeds
    return Feeds(spark.createDataFrame(orders if orders is not None else order_rows(), ORDER_SCHEMA),
                 spark.createDataFrame(customers if customers is not None else customer_rows(), CUSTOMER_SCHEMA),
                 spark.createDataFrame([], PRIOR_CUSTOMER_SCHEMA), spark.createDataFrame([], PRIOR_PRODUCT_SCHEMA))
