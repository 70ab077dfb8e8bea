"""Value lists shared by the store's event contract, models and checks.

These lists must match the event producer's contract exactly; they are
kept here, together and in their natural order, so every model and check
agrees on them.
"""

# The seven event types the producer emits, in funnel order.
EVENT_TYPES = [
    "session_start",
    "page_view",
    "product_view",
    "add_to_cart",
    "checkout_started",
    "order_placed",
    "refund_issued",
]

# Accepted device, channel, country, category, currency and refund-reason values.
DEVICES = ["mobile", "desktop", "tablet"]
CHANNELS = ["organic", "paid_search", "direct", "email", "social"]
COUNTRIES = ["US", "CA", "GB", "DE", "IN", "AU"]
CATEGORIES = ["Electronics", "Home", "Apparel", "Beauty", "Sports", "Books"]
CURRENCIES = ["USD"]
REFUND_REASONS = ["damaged", "wrong_size", "not_as_described", "changed_mind", "late_delivery"]

# The 19 columns of a landed event batch, as the producer's contract names them.
CONTRACT_COLUMNS = [
    "event_id",
    "event_type",
    "event_time",
    "sent_at",
    "session_id",
    "customer_id",
    "device",
    "channel",
    "page",
    "product_id",
    "quantity",
    "unit_price",
    "order_id",
    "amount",
    "currency",
    "items",
    "refund_amount",
    "reason",
    "schema_version",
]

# Columns that stay typed in the raw envelope; everything else goes to the payload.
ENVELOPE_COLUMNS = ["event_id", "event_type", "event_time", "sent_at"]

# Fault types that a drill can inject, in the order used to pick one.
FAULT_TYPES = [
    "schema_new_column",
    "schema_renamed_column",
    "schema_type_change",
    "null_burst",
    "duplicate_burst",
    "price_spike",
    "volume_drop",
    "clock_skew_future",
    "clock_skew_past",
]

# For each fault type, the checks designed to catch it.
FAULT_DETECTORS = {
    "schema_new_column": ["raw.contract_columns"],
    "schema_renamed_column": ["raw.contract_columns", "raw.amount_present", "recon.run_revenue_gap"],
    "schema_type_change": ["raw.amount_numeric_type", "recon.run_revenue_gap"],
    "null_burst": ["raw.customer_id_not_null", "dbt.not_null_fct_orders_customer_id"],
    "duplicate_burst": ["raw.event_id_uniqueness"],
    "price_spike": ["raw.order_amount_range"],
    "volume_drop": ["raw.volume_vs_baseline"],
    "clock_skew_future": ["raw.no_future_events"],
    "clock_skew_past": ["raw.delivery_lag_within_sla"],
}

# Run statuses, check suites and severities.
STATUSES = ["running", "success", "warning", "failed"]
SUITES = ["raw_batch", "marts", "reconciliation", "dbt_test", "dbt_freshness"]
SEVERITIES = ["error", "warn"]

# Business days are New York calendar days.
LOCAL_TZ = "America/New_York"

# Money and quantity types.
MONEY = "decimal(18,2)"
PRICE = "decimal(10,2)"
