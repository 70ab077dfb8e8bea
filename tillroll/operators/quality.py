"""Data-quality checks: raw batch suite, model tests, mart checks, reconciliation, freshness.

A check result is one row ``(suite, check_name, severity, success, observed)``
where ``observed`` is strict JSON text.  Each suite computes every statistic
it needs in a single aggregate over its table and then unfolds the results
into rows with ``inline``; nothing is collected except the few booleans that
decide which columns a landed batch has.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.columns import lenient_amount, local_day, no_nan, safe_numeric, seconds_between
from tillroll.functions.frames import beside
from tillroll.functions.vocab import (
    CATEGORIES, CONTRACT_COLUMNS, CURRENCIES, DEVICES, EVENT_TYPES, MONEY, REFUND_REASONS,
)
from tillroll.operators.marts import ratio_half_up

RESULT_COLUMNS = ["suite", "check_name", "severity", "success", "observed"]

# Thresholds of the raw batch suite.
UNIQUE_SHARE = 0.95
CUSTOMER_NOT_NULL_SHARE = 0.98
ORDER_AMOUNT_MIN = 0
ORDER_AMOUNT_MAX = 2500
FUTURE_SECONDS = 300
LAG_HOURS = 25
LAG_SHARE = 0.995
VOLUME_SHARE = 0.35
VOLUME_MIN_BASELINE = 40
BASELINE_DAYS = 7

# Reconciliation and freshness thresholds.
REVENUE_GAP_MAX = 0.001
DAILY_VS_FACTS_MAX = 0.01
FRESH_WARN_MINUTES = 60
FRESH_ERROR_MINUTES = 180

SAMPLE_SIZE = 20

DRIFT_COLUMNS = ["coupon_code", "order_total"]


def _share(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def observed_json(**fields: Column) -> Column:
    """Observation as JSON text with nulls written out; wrap doubles in ``_f``."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]), {"ignoreNullFields": "false"})


def _f(c: Column) -> Column:
    """A double for an observation: NaN and infinities become null, so the text is strict JSON."""
    return no_nan(c.cast("double"))


def check_row(suite: str, name: str, severity: str, success: Column, observed: Column) -> Column:
    return F.struct(
        F.lit(suite).alias("suite"), F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
        success.alias("success"), observed.alias("observed"),
    )


def unfold(stats: DataFrame, rows: list[Column]) -> DataFrame:
    """One row per check from a one-row statistics frame."""
    return stats.select(F.inline(F.array(*rows))).select(*RESULT_COLUMNS)


# ---------------------------------------------------------------- landed batch shape


def landed_columns(window: DataFrame) -> list[str]:
    """Columns of a landed batch.

    The contract columns, without ``amount`` when the batch carries ``order_total`` and
    no amount, plus each drift column (``coupon_code``, ``order_total``) holding a value.
    Decided from one small aggregate of non-null counts.
    """
    probe = [c for c in ["amount", *DRIFT_COLUMNS] if c in window.columns]
    present = {c: False for c in ["amount", *DRIFT_COLUMNS]}
    if probe:
        row = window.agg(*[F.count(c).alias(c) for c in probe]).first()
        present.update({c: row[c] > 0 for c in probe})
    cols = [c for c in CONTRACT_COLUMNS if c in window.columns]
    if "amount" in cols and present["order_total"] and not present["amount"]:
        cols.remove("amount")
    cols += [c for c in DRIFT_COLUMNS if present[c] and c not in cols]
    return cols


def landed_batch(window: DataFrame) -> DataFrame:
    """The rows of a delivery window as they are landed: its landed columns only."""
    return window.select(*landed_columns(window))


# ---------------------------------------------------------------- raw batch suite


def volume_baseline(raw: DataFrame, start, end, days: int = BASELINE_DAYS) -> DataFrame:
    """Average count of rows sent in the same window on each of the previous ``days`` days.

    Counts (row, n) pairs with ``start - n days < sent_at <= end - n days``, divided by
    ``days`` whatever history exists.  One aggregate with a conditional count per day;
    the outer bounds are a plain range filter that reaches the scan.
    """
    s = F.lit(start).cast("timestamp")
    e = F.lit(end).cast("timestamp")
    ts = F.col("sent_at")

    def shifted(t: Column, n: int) -> Column:
        return t - F.expr(f"INTERVAL {n} DAYS")

    lo = shifted(s, days)
    hi = shifted(e, 1)
    near = raw.select("sent_at").filter((ts > lo) & (ts <= hi))
    pairs = sum(
        (F.count_if((ts > shifted(s, n)) & (ts <= shifted(e, n))) for n in range(1, days + 1)),
        F.lit(0),
    )
    return near.agg((pairs / F.lit(float(days))).alias("baseline_rows")).select(
        s.alias("window_start"), e.alias("window_end"), "baseline_rows"
    )


def raw_batch_checks(batch: DataFrame, baseline: DataFrame | None) -> DataFrame:
    """The raw batch suite over a landed batch, copies included; results are not a gate.

    ``batch`` has the landed columns (see ``landed_batch``).  ``baseline`` is a one-row
    frame with ``baseline_rows`` (``volume_baseline``); without it the volume check is
    skipped.  An empty batch gets only ``raw.contract_columns``; a batch without orders
    or without an ``amount`` column gets no amount checks.
    """
    cols = batch.columns
    fields = {f.name: f.dataType for f in batch.schema.fields}
    has_amount = "amount" in cols
    amount_numeric = has_amount and isinstance(fields["amount"], NumericType)
    contract_ok = set(cols) == set(CONTRACT_COLUMNS)
    is_order = F.col("event_type") == "order_placed"

    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_id").isNull()).alias("id_nulls"),
        F.count("event_id").alias("id_nonnull"),
        F.count_distinct("event_id").alias("id_distinct"),
        F.count_if(F.col("event_type").isNotNull() & ~F.col("event_type").isin(EVENT_TYPES)).alias("bad_types"),
        F.count("event_type").alias("type_nonnull"),
        F.count("customer_id").alias("cust_nonnull"),
        F.count_if(is_order).alias("orders"),
    ]
    clock_ahead = seconds_between("event_time", "sent_at")
    aggs += [
        F.count(clock_ahead).alias("skew_nonnull"),
        F.count_if(clock_ahead > FUTURE_SECONDS).alias("future"),
        F.count_if(-clock_ahead / 3600.0 <= LAG_HOURS).alias("lag_ok"),
    ]
    if has_amount:
        amount = F.col("amount") if amount_numeric else safe_numeric(F.col("amount").cast("string"))
        aggs += [
            F.count_if(is_order & F.col("amount").isNull()).alias("order_amount_nulls"),
            F.count_if(is_order & amount.isNotNull()).alias("order_amount_nonnull"),
            F.count_if(is_order & ~amount.between(ORDER_AMOUNT_MIN, ORDER_AMOUNT_MAX)).alias("order_amount_out"),
        ]
    stats = batch.agg(*aggs)
    if baseline is not None:
        stats = beside(stats, baseline.select("baseline_rows"))
    else:
        stats = stats.withColumn("baseline_rows", F.lit(None).cast("double"))

    n = F.col("n")
    rows: list[tuple[Column, Column]] = []
    suite = "raw_batch"

    def add(name, severity, success, applies=F.lit(True), **obs):
        rows.append((applies, check_row(suite, name, severity, success, observed_json(**obs))))

    nonempty = n > 0
    missing = sorted(set(CONTRACT_COLUMNS) - set(cols))
    extra = sorted(set(cols) - set(CONTRACT_COLUMNS))
    add(
        "raw.contract_columns", "warn", F.lit(contract_ok),
        observed_value=F.lit(", ".join(sorted(cols))),
        details=F.lit(f"missing: {missing}; unexpected: {extra}"),
    )
    add(
        "raw.event_id_not_null", "error", F.col("id_nulls") == 0, nonempty,
        element_count=n, unexpected_count=F.col("id_nulls"),
        unexpected_percent=_f(_share(F.col("id_nulls") * 100, n)),
    )
    uniq = _share(F.col("id_distinct"), F.col("id_nonnull"))
    add(
        "raw.event_id_uniqueness", "warn", F.coalesce(uniq >= UNIQUE_SHARE, F.lit(True)), nonempty,
        observed_value=_f(uniq), element_count=n,
    )
    add(
        "raw.event_type_allowed", "warn", F.col("bad_types") == 0, nonempty,
        element_count=n, unexpected_count=F.col("bad_types"),
        unexpected_percent=_f(_share(F.col("bad_types") * 100, F.col("type_nonnull"))),
    )
    cust_share = _share(F.col("cust_nonnull"), n)
    add(
        "raw.customer_id_not_null", "warn", F.coalesce(cust_share >= CUSTOMER_NOT_NULL_SHARE, F.lit(True)), nonempty,
        element_count=n, unexpected_count=n - F.col("cust_nonnull"),
        unexpected_percent=_f(_share((n - F.col("cust_nonnull")) * 100, n)),
    )
    add("raw.amount_present", "warn", F.lit(has_amount), nonempty, observed_value=F.lit(has_amount))
    if has_amount:
        with_orders = nonempty & (F.col("orders") > 0)
        add(
            "raw.amount_numeric_type", "warn", F.lit(amount_numeric), with_orders,
            observed_value=F.lit(fields["amount"].simpleString()),
        )
        add(
            "raw.order_amount_not_null", "warn", F.col("order_amount_nulls") == 0, with_orders,
            element_count=F.col("orders"), unexpected_count=F.col("order_amount_nulls"),
        )
        add(
            "raw.order_amount_range", "warn", F.col("order_amount_out") == 0, with_orders,
            element_count=F.col("orders"), unexpected_count=F.col("order_amount_out"),
        )
    add(
        "raw.no_future_events", "warn", F.col("future") == 0, nonempty,
        element_count=n, unexpected_count=F.col("future"),
    )
    lag_share = _share(F.col("lag_ok"), F.col("skew_nonnull"))
    add(
        "raw.delivery_lag_within_sla", "warn", F.coalesce(lag_share >= LAG_SHARE, F.lit(True)), nonempty,
        observed_value=_f(lag_share), element_count=F.col("skew_nonnull"),
    )
    base = F.col("baseline_rows")
    add(
        "raw.volume_vs_baseline", "warn", n >= F.floor(base * VOLUME_SHARE), nonempty & (base >= VOLUME_MIN_BASELINE),
        observed_value=n, baseline_rows=_f(F.round(base, 1)),
    )
    tagged = [F.struct(applies.alias("applies"), row.alias("row")) for applies, row in rows]
    return stats.select(F.inline(F.array(*tagged))).filter("applies").select("row.*")


# ---------------------------------------------------------------- generic model tests


def assert_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` on more than one row, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def assert_not_null(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """One row: how many rows have a null in ``column``."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "failures"
    )


def assert_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-null values outside ``values`` with their row counts (exact comparison)."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.cast("string").isin(values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def assert_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-null child values with no parent key, with their child row counts.

    The child is aggregated to one row per value before the anti join, so the join
    is between two key sets.
    """
    values = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    keys = parent.select(F.col(field).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return values.join(keys, "value", "left_anti").select(F.col("value").cast("string").alias("value"), "occurrences")


FUNNEL_STAGES = ["sessions", "product_view_sessions", "cart_sessions", "checkout_sessions", "order_sessions"]


def assert_funnel_monotonic(funnel: DataFrame) -> DataFrame:
    """Funnel rows where some stage exceeds the stage before it."""
    ok = F.lit(True)
    for a, b in zip(FUNNEL_STAGES, FUNNEL_STAGES[1:]):
        ok = ok & (F.col(a) >= F.col(b))
    return funnel.filter(~F.coalesce(ok, F.lit(False)))


def unexpected_sample(df: DataFrame, offending: Column, value: Column, n: int = SAMPLE_SIZE) -> DataFrame:
    """At most ``n`` offending rows with the smallest ``event_id`` (nulls last).

    ``orderBy`` + ``limit`` plans as a per-partition top-k and a final merge of
    ``n`` rows per partition, never a full sort.
    """
    return (
        df.filter(F.coalesce(offending, F.lit(False)))
        .select("event_id", value.cast("string").alias("value"))
        .orderBy(F.asc_nulls_last("event_id"), F.asc_nulls_last("value"))
        .limit(n)
    )


def event_type_rule() -> tuple[Column, Column]:
    """Rows whose event type is set but not one of the seven types (exact case)."""
    t = F.col("event_type")
    return t.isNotNull() & ~t.isin(EVENT_TYPES), t


# ---------------------------------------------------------------- model test suite


@dataclass(frozen=True)
class ModelTest:
    """One declared model test.  ``kind`` is unique, not_null, accepted_values,
    relationships or funnel; ``severity`` is error or warn."""

    name: str
    model: str
    kind: str
    column: str | None = None
    severity: str = "warn"
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None


def _u(model, col, sev="warn"):
    return ModelTest(f"unique_{model}_{col}", model, "unique", col, sev)


def _nn(model, col, sev="warn"):
    return ModelTest(f"not_null_{model}_{col}", model, "not_null", col, sev)


def _av(model, col, values):
    return ModelTest(f"accepted_values_{model}_{col}", model, "accepted_values", col, values=tuple(values))


def _rel(model, col, parent, pcol):
    return ModelTest(f"relationships_{model}_{col}__{parent}", model, "relationships", col, parent=parent, parent_column=pcol)


# The 39 model tests, 19 of them errors, grouped by model in build order.
MODEL_TESTS = [
    _u("raw_events", "event_id"), _nn("raw_events", "event_id"),
    _u("stg_events", "event_id", "error"), _nn("stg_events", "event_id", "error"),
    _nn("stg_events", "event_type"), _av("stg_events", "event_type", EVENT_TYPES),
    _nn("stg_events", "session_id"), _av("stg_events", "device", DEVICES),
    _u("stg_customers", "customer_id", "error"), _nn("stg_customers", "customer_id", "error"),
    _u("stg_products", "product_id", "error"), _nn("stg_products", "product_id", "error"),
    _av("stg_products", "category", CATEGORIES),
    _u("int_sessions", "session_id", "error"), _nn("int_sessions", "session_id", "error"),
    _nn("int_order_items", "product_id"), _rel("int_order_items", "product_id", "stg_products", "product_id"),
    _u("fct_orders", "order_id", "error"), _nn("fct_orders", "order_id", "error"),
    _nn("fct_orders", "amount"), _nn("fct_orders", "customer_id"),
    _rel("fct_orders", "customer_id", "dim_customers", "customer_id"),
    _av("fct_orders", "currency", CURRENCIES), _av("fct_orders", "device", DEVICES),
    _u("fct_refunds", "refund_event_id", "error"), _nn("fct_refunds", "refund_event_id", "error"),
    _nn("fct_refunds", "order_id"), _rel("fct_refunds", "order_id", "fct_orders", "order_id"),
    _av("fct_refunds", "reason", REFUND_REASONS),
    _u("dim_customers", "customer_id", "error"), _nn("dim_customers", "customer_id", "error"),
    _u("dim_products", "product_id", "error"), _nn("dim_products", "product_id", "error"),
    _u("mart_daily_revenue", "day", "error"), _nn("mart_daily_revenue", "day", "error"),
    ModelTest("funnel_is_monotonic_mart_conversion_funnel", "mart_conversion_funnel", "funnel"),
    _nn("mart_cohort_retention", "retention_rate"),
    _u("mart_top_products", "product_id", "error"),
    _av("mart_refund_rate", "category", [*CATEGORIES, "All"]),
]


def failures_of(test: ModelTest, models: dict[str, DataFrame]) -> DataFrame:
    """One row ``failures`` for a test that needs a query of its own: offending values (unique),
    offending rows (relationships) or offending funnel rows."""
    df = models[test.model]
    if test.kind == "unique":
        return assert_unique(df, test.column).agg(F.count(F.lit(1)).alias("failures"))
    if test.kind == "relationships":
        bad = assert_relationships(df, test.column, models[test.parent], test.parent_column)
        return bad.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failures"))
    if test.kind == "funnel":
        return assert_funnel_monotonic(df).agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(test.kind)


def column_failures(test: ModelTest) -> Column | None:
    """Failures of a test that one aggregate over its model counts along with others: rows with a
    null (not null) or offending values (accepted values)."""
    c = F.col(test.column) if test.column else None
    if test.kind == "not_null":
        return F.count_if(c.isNull())
    if test.kind == "accepted_values":
        return F.count_distinct(F.when(~c.cast("string").isin(list(test.values)), c.cast("string")))
    return None


EVENT_TESTS = [t for t in MODEL_TESTS if t.model in ("raw_events", "stg_events")]


def suspect_events(stg: DataFrame) -> DataFrame:
    """Staged events that a test of one column counts, with the columns that the tests of events read.

    The row numbers keep Spark from parsing each payload again for every use in the filter.
    """
    broken = F.lit(False)
    for t in EVENT_TESTS:
        c = F.col(t.column)
        if t.kind == "not_null":
            broken |= c.isNull()
        elif t.kind == "accepted_values":
            broken |= F.coalesce(~c.cast("string").isin(list(t.values)), F.lit(False))
    columns = sorted({t.column for t in EVENT_TESTS})
    return stg.select(*columns, "event_time", F.monotonically_increasing_id().alias("row")).where(broken)


def test_result(test: ModelTest, failures: Column) -> Column:
    """The check row of a model test: status pass, warn (failing warn test) or fail."""
    f = failures.cast("bigint")
    status = F.when(f == 0, "pass").when(F.lit(test.severity) == "error", "fail").otherwise("warn")
    return F.struct(
        F.lit("dbt_test").alias("suite"),
        F.lit(f"dbt.{test.name}").alias("check_name"),
        F.lit(test.severity).alias("severity"),
        (f == 0).alias("success"),
        status.alias("status"),
        f.alias("failures"),
        observed_json(failures=f, status=status).alias("observed"),
    )


def model_test_suite(models: dict[str, DataFrame], tests: list[ModelTest] = MODEL_TESTS) -> DataFrame:
    """All model tests as check rows ``dbt.<test>`` with status and failure count, in the order of ``tests``.

    Tests of single columns share one pass over their model.
    """
    shared: dict[str, list[tuple[int, ModelTest]]] = {}
    parts = []
    for n, t in enumerate(tests):
        if column_failures(t) is not None:
            shared.setdefault(t.model, []).append((n, t))
        else:
            parts.append(failures_of(t, models).select(F.lit(n).alias("n"), test_result(t, F.col("failures")).alias("row")))
    for model, group in shared.items():
        counts = models[model].agg(*[column_failures(t).alias(f"f{n}") for n, t in group])
        rows = [F.struct(F.lit(n).alias("n"), test_result(t, F.col(f"f{n}")).alias("row")) for n, t in group]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts).coalesce(1).sortWithinPartitions("n").select("row.*")


# ---------------------------------------------------------------- mart and reconciliation suites


def mart_checks(daily: DataFrame, funnel: DataFrame, cohorts: DataFrame) -> DataFrame:
    """The four post-build mart checks with their offending row counts."""
    day_counts = daily.groupBy("day").agg(F.count(F.lit(1)).alias("k"))
    d = daily.agg(F.count_if(F.col("gross_revenue") < 0).alias("neg"))
    dup = day_counts.agg(F.coalesce(F.sum(F.when(F.col("k") > 1, F.col("k"))), F.lit(0)).alias("dup"))
    fu = funnel.agg(F.count_if(F.col("sessions") < F.col("order_sessions")).alias("over"))
    co = cohorts.agg(F.count_if(~F.col("retention_rate").between(0, 1)).alias("out"))
    stats = beside(d, dup, fu, co)

    def row(name, severity, count):
        c = count.cast("bigint")
        return F.struct(
            F.lit("marts").alias("suite"), F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
            (c == 0).alias("success"), c.alias("unexpected_count"),
        )

    return stats.select(F.inline(F.array(
        row("marts.daily_revenue_non_negative", "warn", F.col("neg")),
        row("marts.daily_revenue_day_unique", "error", F.col("dup")),
        row("marts.funnel_orders_le_sessions", "warn", F.col("over")),
        row("marts.cohort_retention_bounds", "warn", F.col("out")),
    )))


def batch_raw_orders(raw: DataFrame, batch_id: str) -> DataFrame:
    """Order events first inserted by one batch, with their lenient amount."""
    v = F.try_parse_json("payload")
    amount = F.try_variant_get(v, "$.amount", "string")
    total = F.try_variant_get(v, "$.order_total", "string")
    return raw.filter((F.col("batch_id") == batch_id) & (F.col("event_type") == "order_placed")).select(
        "event_id", lenient_amount(amount, total).alias("raw_amount")
    )


def _matched(raw_orders: DataFrame, orders: DataFrame) -> DataFrame:
    facts = orders.select(F.col("order_event_id").alias("event_id"), F.col("amount").alias("mart_amount"), F.lit(True).alias("_hit"))
    return raw_orders.join(facts, "event_id", "left")


def recon_revenue_gap(raw: DataFrame, orders: DataFrame, batch_id: str) -> DataFrame:
    """Batch revenue read leniently from raw against the matched order facts."""
    m = _matched(batch_raw_orders(raw, batch_id), orders)
    s = m.agg(
        F.count(F.lit(1)).alias("raw_orders"),
        F.sum("raw_amount").cast(MONEY).alias("raw_revenue"),
        F.count("_hit").alias("mart_orders"),
        F.sum("mart_amount").cast(MONEY).alias("mart_revenue"),
    )
    raw_rev = F.col("raw_revenue")
    gap = F.when(F.coalesce(raw_rev, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        ratio_half_up(F.abs(raw_rev - F.coalesce("mart_revenue", F.lit(0))) * 100, raw_rev * 100, 6)  # in whole cents
    )
    return s.select(
        F.lit("recon.run_revenue_gap").alias("check_name"), F.lit("error").alias("severity"),
        (gap <= REVENUE_GAP_MAX).alias("success"),
        F.col("raw_orders").cast("bigint").alias("raw_orders"), "raw_revenue",
        F.col("mart_orders").cast("bigint").alias("mart_orders"), "mart_revenue",
        gap.alias("gap_pct"),
    )


def recon_orders_published(raw: DataFrame, orders: DataFrame, batch_id: str) -> DataFrame:
    """Every raw order event of the batch has a fact row."""
    m = _matched(batch_raw_orders(raw, batch_id), orders)
    s = m.agg(F.count(F.lit(1)).alias("raw_orders"), F.count_if(F.col("_hit").isNull()).alias("missing"))
    return s.select(
        F.lit("recon.run_orders_published").alias("check_name"), F.lit("error").alias("severity"),
        (F.col("missing") == 0).alias("success"),
        F.col("raw_orders").cast("bigint").alias("raw_orders"), F.col("missing").cast("bigint").alias("missing"),
    )


def recon_daily_vs_facts(daily: DataFrame, orders: DataFrame) -> DataFrame:
    """The daily mart's gross revenue adds up to the order facts within a cent."""
    d = daily.agg(F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast(MONEY).alias("daily_total"))
    o = orders.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("fact_total"))
    return beside(d, o).select(
        F.lit("recon.daily_mart_matches_fct").alias("check_name"), F.lit("error").alias("severity"),
        (F.abs(F.col("daily_total") - F.col("fact_total")) <= DAILY_VS_FACTS_MAX).alias("success"),
        "daily_total", "fact_total",
    )


def mart_suite(daily, funnel, cohorts, raw, orders, batch_id: str) -> DataFrame:
    """The seven post-build checks in order: four mart checks, then three reconciliations."""
    marts = mart_checks(daily, funnel, cohorts).select(
        "suite", "check_name", "severity", "success",
        observed_json(unexpected_count=F.col("unexpected_count")).alias("observed"),
    )
    gap = recon_revenue_gap(raw, orders, batch_id)
    pub = recon_orders_published(raw, orders, batch_id)
    dvf = recon_daily_vs_facts(daily, orders)
    recon = [
        gap.select("check_name", "severity", "success", observed_json(
            raw_orders=F.col("raw_orders"), raw_revenue=F.col("raw_revenue").cast("string"),
            mart_orders=F.col("mart_orders"), mart_revenue=F.col("mart_revenue").cast("string"),
            gap_pct=_f(F.col("gap_pct"))).alias("observed")),
        pub.select("check_name", "severity", "success", observed_json(
            raw_orders=F.col("raw_orders"), missing=F.col("missing")).alias("observed")),
        dvf.select("check_name", "severity", "success", observed_json(
            daily_total=F.col("daily_total").cast("string"), fact_total=F.col("fact_total").cast("string")).alias("observed")),
    ]
    out = marts.withColumn("position", F.lit(0))
    order = {
        "marts.daily_revenue_non_negative": 1, "marts.daily_revenue_day_unique": 2,
        "marts.funnel_orders_le_sessions": 3, "marts.cohort_retention_bounds": 4,
    }
    pos = F.lit(0)
    for name, p in order.items():
        pos = F.when(F.col("check_name") == name, F.lit(p)).otherwise(pos)
    out = marts.withColumn("position", pos)
    for i, r in enumerate(recon, start=5):
        out = out.unionByName(r.withColumn("suite", F.lit("reconciliation")).withColumn("position", F.lit(i)))
    return out.select(F.col("position").cast("int").alias("position"), *RESULT_COLUMNS)


def source_freshness(raw: DataFrame, as_of) -> DataFrame:
    """Age in minutes of the latest load; pass up to 60, warn up to 180, error beyond."""
    age = seconds_between(F.lit(as_of).cast("timestamp"), F.max("loaded_at")) / 60.0
    s = raw.agg(age.alias("age_minutes"))
    a = F.col("age_minutes")
    state = F.when(a <= FRESH_WARN_MINUTES, "pass").when(a <= FRESH_ERROR_MINUTES, "warn").otherwise("error")
    return s.select(
        F.lit("freshness.events").alias("check_name"), F.lit("dbt_freshness").alias("suite"),
        a.alias("age_minutes"), state.alias("state"), (state == "pass").alias("success"),
        F.when(state == "error", "error").otherwise("warn").alias("severity"),
    )


# ---------------------------------------------------------------- row by row


def failed_checks() -> Column:
    """Names of the raw checks that one landed row breaks by itself, sorted."""
    is_order, amount = F.col("event_type") == "order_placed", F.nanvl("amount", F.lit(None).cast("double"))
    ahead = seconds_between("event_time", "sent_at")
    rules = {
        "load.keys_not_null": F.col("event_id").isNull() | F.col("event_type").isNull() | F.col("event_time").isNull(),
        "raw.customer_id_not_null": F.col("customer_id").isNull(),
        "raw.delivery_lag_within_sla": -ahead > LAG_HOURS * 3600,
        "raw.event_id_not_null": F.col("event_id").isNull(),
        "raw.event_type_allowed": ~F.col("event_type").isin(EVENT_TYPES),
        "raw.no_future_events": ahead > FUTURE_SECONDS,
        "raw.order_amount_not_null": is_order & amount.isNull(),
        "raw.order_amount_range": is_order & ~amount.between(ORDER_AMOUNT_MIN, ORDER_AMOUNT_MAX),
    }
    return F.array_compact(F.array(*[F.when(broken, name) for name, broken in rules.items()]))


def recovered_amounts(raw: DataFrame, orders: DataFrame, tz: str) -> DataFrame:
    """Amounts of order facts without one, read leniently from the events that they come from."""
    missing = orders.where("amount is null").select(F.col("order_event_id").alias("event_id"), "order_id", local_day("order_time", tz).alias("order_day"))
    text = F.from_json("payload", "amount string, order_total string")
    events = raw.where("event_type = 'order_placed'").join(missing, "event_id").select("*", text.alias("t"))
    from_amount = lenient_amount(F.col("t.amount"), F.lit(None).cast("string"))
    amount = lenient_amount(F.col("t.amount"), F.col("t.order_total")).cast(MONEY)
    return events.select(
        F.col("event_id").alias("order_event_id"), "order_id", "batch_id", "order_day",
        F.when(from_amount.isNotNull(), "amount").otherwise("order_total").alias("source"), amount.alias("recovered_amount"),
    ).where("recovered_amount is not null")


# Rows that break a check, in DuckDB's dialect, over a view named ``deliveries``.
QUARANTINE_SQL = """
SELECT event_id, event_type, event_time, sent_at, delivered_at, failed_checks FROM (
  SELECT *, list_filter([
    CASE WHEN event_id IS NULL OR event_type IS NULL OR event_time IS NULL THEN 'load.keys_not_null' END,
    CASE WHEN customer_id IS NULL THEN 'raw.customer_id_not_null' END,
    CASE WHEN sent_at - event_time > INTERVAL 25 HOURS THEN 'raw.delivery_lag_within_sla' END,
    CASE WHEN event_id IS NULL THEN 'raw.event_id_not_null' END,
    CASE WHEN event_type NOT IN ('session_start', 'page_view', 'product_view', 'add_to_cart', 'checkout_started', 'order_placed', 'refund_issued')
         THEN 'raw.event_type_allowed' END,
    CASE WHEN event_time - sent_at > INTERVAL 300 SECONDS THEN 'raw.no_future_events' END,
    CASE WHEN event_type = 'order_placed' AND (amount IS NULL OR isnan(amount)) THEN 'raw.order_amount_not_null' END,
    CASE WHEN event_type = 'order_placed' AND NOT isnan(amount) AND (amount < 0 OR amount > 2500) THEN 'raw.order_amount_range' END
  ], lambda x: x IS NOT NULL) AS failed_checks FROM deliveries)
WHERE len(failed_checks) > 0
"""
