"""Fragments shared by the expected-result SQL statements (DuckDB dialect) used to test jobs.

The statements read the raw tables registered as views under their table names.
"""

TIME_TEXT_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def ts(col: str) -> str:
    """DuckDB expression parsing stored time text; malformed text is null."""
    return (f"CASE WHEN regexp_full_match({col}, '{TIME_TEXT_REGEX}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


TYPED_ORDERS = f"""typed AS (
  SELECT order_id, customer_id, order_status,
    {ts('order_purchase_timestamp')} AS order_purchase_timestamp,
    {ts('order_approved_at')} AS order_approved_at,
    {ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {ts('order_delivered_customer_date')} AS order_delivered_customer_date,
    {ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM shop_orders)"""

COHORT = f"""{TYPED_ORDERS},
cohort AS (
  SELECT *,
    CAST(order_delivered_customer_date > order_estimated_delivery_date AS TINYINT) AS is_late,
    date_diff('microsecond', order_approved_at, order_estimated_delivery_date) / 86400000000.0
      AS promised_days
  FROM typed
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL AND order_approved_at IS NOT NULL)"""


def pct(num: str, den: str) -> str:
    """100 x num / den rounded to two places, ties to even."""
    return f"round_even(CAST({num} AS DOUBLE) * 100.0 / {den} * 100, 0) / 100"
