"""The marketplace catalogue: the contract of each raw table and the foreign-key edges."""

from __future__ import annotations

from parcelscope.operators.contracts import Contract, Field, ge, gt, isin, le, str_length
from parcelscope.operators.orders import ORDER_STATUSES

PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
# The country's bounding box; points outside it are data-quality errors.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -32.0)
ZIP_MIN, ZIP_MAX = 1000, 99999

ORDERS_CONTRACT = Contract("shop_orders", (
    Field("order_id", unique=True),
    Field("customer_id"),
    Field("order_status", rules=(isin(ORDER_STATUSES),)),
    Field("order_purchase_timestamp"),
    Field("order_approved_at", nullable=True),
    Field("order_delivered_carrier_date", nullable=True),
    Field("order_delivered_customer_date", nullable=True),
    Field("order_estimated_delivery_date"),
), key_columns=("order_id",))

CUSTOMERS_CONTRACT = Contract("customers", (
    Field("customer_id", unique=True),
    Field("customer_unique_id"),
    Field("customer_zip_code_prefix", "long", rules=(ge(ZIP_MIN), le(ZIP_MAX))),
    Field("customer_city"),
    Field("customer_state", rules=(str_length(2, 2),)),
), key_columns=("customer_id",))

ORDER_ITEMS_CONTRACT = Contract("order_items", (
    Field("order_id"),
    Field("order_item_id", "long", rules=(ge(1),)),
    Field("product_id"),
    Field("seller_id"),
    Field("shipping_limit_date"),
    Field("price", "double", rules=(gt(0),)),
    Field("freight_value", "double", rules=(ge(0),)),
), key_columns=("order_id", "order_item_id"))

ORDER_PAYMENTS_CONTRACT = Contract("order_payments", (
    Field("order_id"),
    Field("payment_sequential", "long", rules=(ge(1),)),
    Field("payment_type", rules=(isin(PAYMENT_TYPES),)),
    Field("payment_installments", "long", rules=(ge(0), le(24))),
    Field("payment_value", "double", rules=(ge(0),)),
), key_columns=("order_id", "payment_sequential"))

ORDER_REVIEWS_CONTRACT = Contract("order_reviews", (
    Field("review_id"),
    Field("order_id"),
    Field("review_score", "long", rules=(ge(1), le(5))),
    Field("review_comment_title", nullable=True),
    Field("review_comment_message", nullable=True),
    Field("review_creation_date"),
    Field("review_answer_timestamp"),
), key_columns=("review_id", "order_id"))

PRODUCTS_CONTRACT = Contract("products", (
    Field("product_id", unique=True),
    Field("product_category_name", nullable=True),
    Field("product_name_lenght", "double", nullable=True, rules=(ge(0),)),
    Field("product_description_lenght", "double", nullable=True, rules=(ge(0),)),
    Field("product_photos_qty", "double", nullable=True, rules=(ge(0),)),
    Field("product_weight_g", "double", nullable=True, rules=(gt(0),)),
    Field("product_length_cm", "double", nullable=True, rules=(gt(0),)),
    Field("product_height_cm", "double", nullable=True, rules=(gt(0),)),
    Field("product_width_cm", "double", nullable=True, rules=(gt(0),)),
), key_columns=("product_id",))

SELLERS_CONTRACT = Contract("sellers", (
    Field("seller_id", unique=True),
    Field("seller_zip_code_prefix", "long", rules=(ge(ZIP_MIN), le(ZIP_MAX))),
    Field("seller_city"),
    Field("seller_state", rules=(str_length(2, 2),)),
), key_columns=("seller_id",))

GEOLOCATION_CONTRACT = Contract("geolocation", (
    Field("geolocation_zip_code_prefix", "long", rules=(ge(ZIP_MIN), le(ZIP_MAX))),
    Field("geolocation_lat", "double", rules=(ge(LAT_RANGE[0]), le(LAT_RANGE[1]))),
    Field("geolocation_lng", "double", rules=(ge(LNG_RANGE[0]), le(LNG_RANGE[1]))),
    Field("geolocation_city"),
    Field("geolocation_state", rules=(str_length(2, 2),)),
), key_columns=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                "geolocation_city", "geolocation_state"))

CATEGORY_TRANSLATION_CONTRACT = Contract("category_translation", (
    Field("product_category_name", unique=True),
    Field("product_category_name_english"),
), key_columns=("product_category_name",))

CONTRACTS = {c.table: c for c in (
    ORDERS_CONTRACT, CUSTOMERS_CONTRACT, ORDER_ITEMS_CONTRACT, ORDER_PAYMENTS_CONTRACT,
    ORDER_REVIEWS_CONTRACT, PRODUCTS_CONTRACT, SELLERS_CONTRACT, GEOLOCATION_CONTRACT,
    CATEGORY_TRANSLATION_CONTRACT)}

# Foreign-key edges (name, child table, child column, parent table, parent column,
# drop null child keys first).
EDGES = (
    ("orders_customers", "shop_orders", "customer_id", "customers", "customer_id", False),
    ("items_orders", "order_items", "order_id", "shop_orders", "order_id", False),
    ("payments_orders", "order_payments", "order_id", "shop_orders", "order_id", False),
    ("reviews_orders", "order_reviews", "order_id", "shop_orders", "order_id", False),
    ("items_products", "order_items", "product_id", "products", "product_id", False),
    ("items_sellers", "order_items", "seller_id", "sellers", "seller_id", False),
    ("customers_geolocation", "customers", "customer_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix", False),
    ("sellers_geolocation", "sellers", "seller_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix", False),
    ("products_categories", "products", "product_category_name", "category_translation",
     "product_category_name", True),
)

# Declared unique keys of the catalogue.
DECLARED_KEYS = tuple((c.table, f.name) for c in CONTRACTS.values() for f in c.fields if f.unique)
