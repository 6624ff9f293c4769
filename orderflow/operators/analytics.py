"""Reports over the fact tables: revenue, customers, baskets, cohorts and rankings.

Inputs are the detail frames of ``orderflow.plans.shop.Shop``: order lines carry
their exact decimal ``line_total`` and orders their exact ``cost_exact`` next to
the double columns, so every money sum is exact and independent of row order;
it is cast to double last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.ranking import global_row_number, ntile_of_position
from orderflow.operators.sequences import running_within_key
from orderflow.operators.staging import matched_basket
from orderflow.session import checkpoint_root


def _money(c: str) -> F.Column:
    return F.sum(c).cast("double")


def month_of(c: str) -> F.Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, orders, lines and units per calendar day of order time."""
    g = lines.where(F.col("created_date").isNotNull()).groupBy(F.to_date("created_date").alias("order_date")).agg(
        F.count_distinct("id").alias("orders"),
        F.count("*").alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        _money("line_total").alias("revenue"),
    )
    return g.withColumn("avg_order_value", F.col("revenue") / F.col("orders"))


def revenue_by_product(lines: DataFrame) -> DataFrame:
    """Volume and revenue per exact product name; an order has one line per product, so lines count its orders."""
    return lines.groupBy("product").agg(
        F.count("id").alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        _money("line_total").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("created_date").alias("first_sold"),
        F.max("created_date").alias("last_sold"),
    )


def revenue_by_state(orders: DataFrame) -> DataFrame:
    """Priced orders, customers and revenue per customer state (null state is a group)."""
    g = orders.where(F.col("cost_exact").isNotNull()).groupBy("state").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        _money("cost_exact").alias("revenue"),
    )
    return g.withColumn("avg_order_value", F.col("revenue") / F.col("orders"))


def product_categories(stg_products_df: DataFrame) -> DataFrame:
    """Category of each catalogue name: the smallest non-null category listed for it."""
    return stg_products_df.where(F.col("product_name").isNotNull()).groupBy(
        F.col("product_name").alias("product")
    ).agg(F.min("category").alias("category"))


def with_category(lines: DataFrame, stg_products_df: DataFrame) -> DataFrame:
    return lines.join(product_categories(stg_products_df), on="product", how="left")


def monthly_category_revenue(lines: DataFrame, stg_products_df: DataFrame) -> DataFrame:
    """Revenue per month and category, with month subtotals and a grand total (a rollup)."""
    dated = with_category(lines.where(F.col("created_date").isNotNull()), stg_products_df).withColumn(
        "month", month_of("created_date")
    )
    g = dated.rollup("month", "category").agg(
        F.grouping_id("month", "category").alias("_gid"),
        F.count("*").alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        _money("line_total").alias("revenue"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "month").otherwise("all")
    return g.select("month", "category", level.alias("level"), "lines", "units", "revenue")


def order_line_margin(lines: DataFrame, stg_products_df: DataFrame) -> DataFrame:
    """List value, promotion discount and revenue per month and category.

    A name's list price is the greatest the catalogue gives it. Lines of names
    without one are counted apart, with their revenue.
    """
    catalogue = stg_products_df.where(F.col("product_name").isNotNull()).groupBy(
        F.col("product_name").alias("product")
    ).agg(F.min("category").alias("category"), F.max("price").alias("list_price"))
    dated = lines.where(F.col("created_date").isNotNull()).join(catalogue, on="product", how="left")
    listed = F.col("list_price").isNotNull()
    list_value = F.col("list_price") * F.col("quantity")

    def total(value: F.Column, rows: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(rows, value)).cast("double"), F.lit(0.0))

    return dated.groupBy(month_of("created_date").alias("month"), "category").agg(
        F.count("*").alias("lines"),
        F.count_if(~listed).alias("unlisted_lines"),
        total(F.col("line_total"), ~listed).alias("unlisted_revenue"),
        total(list_value, listed).alias("list_value"),
        total(list_value - F.col("line_total"), listed).alias("discount"),
        total(F.col("line_total"), listed).alias("revenue"),
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per customer id: orders, priced orders, total and average spend, first and last order.

    A hash aggregation with map-side partial sums: a customer id holding a large
    share of orders is combined inside each task before the shuffle.
    """
    g = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count("cost_exact").alias("priced_orders"),
        _money("cost_exact").alias("total_spent"),
        F.min("created_date").alias("first_order_at"),
        F.max("created_date").alias("last_order_at"),
    )
    return g.select(
        "customer_id", "orders", "priced_orders", "total_spent",
        (F.col("total_spent") / F.col("priced_orders")).alias("avg_order_value"),
        "first_order_at", "last_order_at",
        F.datediff(F.to_date("last_order_at"), F.to_date("first_order_at")).alias("active_days"),
    )


def top_customers_by_spend(clv: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers who spent most; ties by customer id. A top-k: each task keeps its own top n."""
    top = clv.where(F.col("total_spent").isNotNull()).orderBy(
        F.col("total_spent").desc(), F.col("customer_id").asc()
    ).limit(n)
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "total_spent", "orders")


def top_products_per_month(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with most revenue per month; ties by product name."""
    g = lines.where(F.col("created_date").isNotNull()).groupBy(month_of("created_date").alias("month"), "product").agg(
        F.sum("line_total").alias("_revenue"), F.sum(F.col("quantity").cast("bigint")).alias("units")
    )
    w = Window.partitionBy("month").orderBy(F.col("_revenue").desc(), F.col("product").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("month", "rank", "product", F.col("_revenue").cast("double").alias("revenue"), "units")


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    """Orders per number of distinct products, and their share of all orders."""
    g = orders.groupBy(F.col("n_lines").alias("basket_size")).agg(F.count("*").alias("orders"))
    total = orders.select(F.count("*")).scalar()
    return g.select("basket_size", "orders", (F.col("orders") / total).alias("share"))


def orders_by_weekday_hour(orders: DataFrame) -> DataFrame:
    """Orders and revenue by weekday (1 Monday .. 7 Sunday) and hour, in naive local time."""
    o = orders.where(F.col("created_date").isNotNull())
    return o.groupBy(
        (F.weekday(F.col("created_date")) + 1).alias("weekday"), F.hour("created_date").alias("hour")
    ).agg(F.count("*").alias("orders"), F.coalesce(_money("cost_exact"), F.lit(0.0)).alias("revenue"))


def customer_growth_monthly(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """New customers per month, running total, and how many of them ever ordered."""
    buyers = orders.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id")).distinct()
    c = customers.where(F.col("created_time").isNotNull()).select("id", month_of("created_time").alias("month"))
    flagged = c.join(buyers.withColumn("_buyer", F.lit(True)), on="id", how="left")
    g = flagged.groupBy("month").agg(
        F.count("*").alias("new_customers"), F.count_if(F.col("_buyer").isNotNull()).alias("with_orders")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select(
        "month", "new_customers", F.sum("new_customers").over(running).alias("cumulative_customers"), "with_orders"
    )


def product_pair_affinity(orders: DataFrame) -> DataFrame:
    """Support, confidence and lift of every product pair bought in the same accepted order.

    The pairs are built inside each order row from its sorted product names and
    counted in one pass, together with each product (as a pair with itself) and the
    orders that have a line (as a pair of nulls).
    """
    checkpoint_root(orders.sparkSession)
    names = F.array_sort(F.map_keys(matched_basket(F.col("order_products"), F.col("order_quantity"))))
    baskets = orders.select(names.alias("names")).where(F.size("names") > 0)
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 1, F.size("names")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    nobody = F.array(F.struct(F.lit(None).cast("string").alias("product_a"), F.lit(None).cast("string").alias("product_b")))
    counts = baskets.select(F.explode(F.concat(nobody, pairs)).alias("p")).groupBy("p.product_a", "p.product_b").agg(
        F.count("*").alias("together")).checkpoint()
    n_orders = counts.where(F.col("product_a").isNull()).select(F.max("together")).scalar()
    single = counts.where(F.col("product_a") == F.col("product_b"))
    pa = single.select("product_a", F.col("together").alias("orders_a"))
    pb = single.select("product_b", F.col("together").alias("orders_b"))
    j = counts.where(F.col("product_a") < F.col("product_b")).join(pa, on="product_a").join(pb, on="product_b")
    t = F.col("together").cast("double")
    return j.select(
        "product_a", "product_b", "together", "orders_a", "orders_b",
        (t / n_orders).alias("support"),
        (t / F.col("orders_a")).alias("confidence_ab"),
        (t / F.col("orders_b")).alias("confidence_ba"),
        (t * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first order.

    Orders are first reduced to distinct (customer, month) pairs, so the window
    that finds each customer's first month holds at most one row per month.
    """
    active = orders.where(F.col("customer_id").isNotNull() & F.col("created_date").isNotNull()).select(
        "customer_id", month_of("created_date").alias("month")
    ).distinct()
    w = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort_month", F.min("month").over(w)).withColumn(
        "months_since", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    )
    g = with_cohort.groupBy("cohort_month", "months_since").agg(F.count("*").alias("active_customers"))
    sizes = g.where(F.col("months_since") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    j = g.join(sizes, on="cohort_month")
    return j.select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


RFM_REFERENCE_DATE = "2026-12-01"


def rfm_segments(clv: DataFrame, reference_date: str = RFM_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 best) per customer.

    Each score is the customer's position in a global sort cut into five groups.
    Positions come from a distributed row number (range-partitioned sort plus
    per-partition offsets), never from a window without partitioning.
    """
    base = clv.where(F.col("total_spent").isNotNull() & F.col("last_order_at").isNotNull()).select(
        "customer_id",
        F.datediff(F.lit(reference_date).cast("date"), F.to_date("last_order_at")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("total_spent").alias("monetary"),
    )
    n = base.select(F.count("*")).scalar()
    r = global_row_number(base, [F.col("recency_days").desc(), F.col("customer_id").asc()], "_r")
    f = global_row_number(r, [F.col("frequency").asc(), F.col("customer_id").asc()], "_f")
    m = global_row_number(f, [F.col("monetary").asc(), F.col("customer_id").asc()], "_m")
    scored = m.select(
        "customer_id", "recency_days", "frequency", "monetary",
        ntile_of_position(F.col("_r"), n, 5).alias("r_score"),
        ntile_of_position(F.col("_f"), n, 5).alias("f_score"),
        ntile_of_position(F.col("_m"), n, 5).alias("m_score"),
    )
    return scored.withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Each order's number in its customer's history and days since the previous order.

    Ordered per customer by a skew-safe segmented scan: a customer holding a large
    share of all orders is spread over many tasks.
    """
    o = orders.where(F.col("customer_id").isNotNull() & F.col("created_date").isNotNull()).select(
        "customer_id", "id", "created_date"
    )
    seq = running_within_key(o, "customer_id", ["created_date", "id"])
    # Zone-less difference: no session time zone (and no daylight-saving shift) is involved.
    gap = F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("created_date")) / 86400e6
    return seq.select(
        "customer_id", "id", "created_date", F.col("_seq").alias("order_number"), gap.alias("days_since_previous")
    )


def running_customer_spend(orders: DataFrame) -> DataFrame:
    """Each customer's cumulative priced spend after every order (skew-safe segmented scan)."""
    o = orders.where(F.col("customer_id").isNotNull() & F.col("created_date").isNotNull()).select(
        "customer_id", "id", "created_date", "cost", "cost_exact"
    )
    seq = running_within_key(o, "customer_id", ["created_date", "id"], value="cost_exact")
    return seq.select(
        "customer_id", "id", "created_date", "cost",
        F.coalesce(F.col("_cum"), F.lit(0)).cast("double").alias("cumulative_spend"),
    )


def product_rolling_7d_units(lines: DataFrame) -> DataFrame:
    """Daily units per product with trailing seven-calendar-day units and revenue."""
    daily = lines.where(F.col("created_date").isNotNull()).groupBy(
        "product", F.to_date("created_date").alias("sale_date")
    ).agg(F.sum(F.col("quantity").cast("bigint")).alias("units"), F.sum("line_total").alias("_rev"))
    day = F.datediff(F.col("sale_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("product").orderBy(day).rangeBetween(-6, 0)
    return daily.select(
        "product", "sale_date", "units",
        F.sum("units").over(w).alias("units_7d"),
        F.sum("_rev").over(w).cast("double").alias("revenue_7d"),
    )


def state_month_revenue_cube(orders: DataFrame) -> DataFrame:
    """Revenue by state and month with every subtotal (a cube)."""
    o = orders.where(F.col("cost_exact").isNotNull() & F.col("created_date").isNotNull()).withColumn(
        "month", month_of("created_date")
    )
    g = o.cube("state", "month").agg(
        F.grouping_id("state", "month").alias("_gid"),
        F.count("*").alias("orders"),
        _money("cost_exact").alias("revenue"),
    )
    gs = (
        F.when(F.col("_gid") == 0, "state_month")
        .when(F.col("_gid") == 1, "state")
        .when(F.col("_gid") == 2, "month")
        .otherwise("all")
    )
    return g.select("state", "month", gs.alias("grouping_set"), "orders", "revenue")


def cart_build_time(cart_picks: DataFrame) -> DataFrame:
    """Picks, products and minutes from first to last pick per order reference."""
    picks = cart_picks.distinct()
    g = picks.groupBy("order_ref").agg(
        F.count("*").alias("picks"),
        F.count_distinct("product_name").alias("products"),
        F.min("picked_at").alias("first_pick"),
        F.max("picked_at").alias("last_pick"),
    )
    minutes = (F.unix_micros("last_pick") - F.unix_micros("first_pick")) / 60e6
    return g.withColumn("build_minutes", minutes.cast("double"))


def approx_distinct_customers_daily(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders and a HyperLogLog++ estimate of distinct ordering customers per day."""
    o = orders.where(F.col("created_date").isNotNull() & F.col("customer_id").isNotNull())
    return o.groupBy(F.to_date("created_date").alias("order_date")).agg(
        F.count("*").alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def approx_line_value_quantiles(lines: DataFrame, stg_products_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of line value per category (Greenwald-Khanna sketch)."""
    g = with_category(lines, stg_products_df).groupBy("category").agg(
        F.count("*").alias("lines"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select("category", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_products(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-selling products by units.

    Units per product are summed with map-side combining, which keeps at most one
    partial sum per product in each task, so the result is exact; it satisfies any
    heavy-hitter error bound at the cost of a sketch.
    """
    units = lines.groupBy("product").agg(F.sum(F.col("quantity").cast("bigint")).alias("approx_units"))
    top = units.orderBy(F.col("approx_units").desc(), F.col("product").asc()).limit(n)
    w = Window.orderBy(F.col("approx_units").desc(), F.col("product").asc())
    return top.select(F.row_number().over(w).alias("rank"), "product", "approx_units")
