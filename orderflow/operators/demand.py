"""What customers will want next: product recommendations and weekly demand forecasts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderflow.sources.tables import written_once


# Purchases, or pairs of products, that one task scores together; candidates it scores them for; scores held at once.
SHARE = 1 << 19
CANDIDATES = 1 << 12
SCORES = 1 << 20


def best_candidates(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of customers and pairs of products: each customer's ``top`` candidates as (-score, product)."""
    def best(customers: pa.Table, pairs: pa.Table) -> pa.Table:
        held, other, product = (table.column(name).combine_chunks() for table, name in (
            (customers, "products"), (pairs, "other"), (pairs, "product")))
        names = pc.unique(other)
        names = names.take(pc.sort_indices(names))
        known, width = pc.unique(product), len(names)
        # The pairs of each product in a row.
        row, column = (pc.index_in(x, value_set=y).to_numpy() for x, y in ((product, known), (other, names)))
        order = np.argsort(row, kind="stable")
        column, weight = column[order].astype(np.int64), pairs.column("together").to_numpy()[order]
        lengths = np.append(np.bincount(row, minlength=len(known)), 0)
        starts = np.cumsum(lengths) - lengths

        flat, sizes = held.flatten(), held.value_lengths().to_numpy()
        ends = np.cumsum(np.append(0, sizes))
        customer = np.repeat(np.arange(len(sizes)), sizes)
        rows = pc.fill_null(pc.index_in(flat, value_set=known), len(known)).to_numpy()
        own = pc.fill_null(pc.index_in(flat, value_set=names), -1).to_numpy()

        step, most, found = max(SCORES // max(width, 1), 1), min(top, width), []
        for first in range(0, len(sizes) if width else 0, step):
            last = min(first + step, len(sizes))
            scores = np.zeros((last - first) * width)
            for begin in range(ends[first], ends[last], step):
                part = slice(begin, min(begin + step, ends[last]))
                n = lengths[rows[part]]
                at = np.arange(n.sum()) + np.repeat(starts[rows[part]] - np.cumsum(n) + n, n)
                scores += np.bincount(np.repeat((customer[part] - first) * width, n) + column[at], weight[at], len(scores))
            mine = slice(ends[first], ends[last])
            scores[((customer[mine] - first) * width + own[mine])[own[mine] >= 0]] = 0
            # Scores and places of names in one number: the higher score first, then the smaller name.
            ranked = scores.reshape(-1, width).astype(np.int64) * width + np.arange(width)[::-1]
            ranked = np.sort(np.partition(ranked, width - most, axis=1)[:, width - most :], axis=1)[:, ::-1]
            who, place = np.nonzero(ranked >= width)
            found.append(np.stack([who + first, ranked[who, place]]))
        who, ranked = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
        score, place = np.divmod(ranked, max(width, 1))
        chosen = pa.StructArray.from_arrays([pa.array(-score), names.take(pa.array(width - 1 - place))], ["below", "product"])
        bounds = np.searchsorted(who, np.arange(len(sizes) + 1)).astype(np.int32)
        return pa.table({"customer_id": customers.column("customer_id"), "best": pa.ListArray.from_arrays(bounds, chosen)})

    return best


def recommend_products(order_lines: DataFrame, catalogue: DataFrame, top: int = 10) -> DataFrame:
    """Up to ``top`` catalogue products for each customer, by what buyers of the same products also bought.

    A product that the customer lacks scores the number of customers who have both it
    and p, summed over the customer's products p. Ties go to the smaller name.

    Pairs are made inside a customer's products and added up before the shuffle. The scores
    of all products for all customers would be far more data than either, so they are made
    and ranked inside tasks, each of which has a share of the customers and of the candidates.
    """
    bought = written_once(order_lines.where("customer_id != ''").groupBy("customer_id").agg(
        F.collect_set("product").alias("products")), "bought-products")
    pairs = bought.select("products", F.explode("products").alias("product")).select(
        "product", F.explode("products").alias("other")).where("product != other")
    names = catalogue.select(F.col("product_name").alias("other")).distinct()
    together = written_once(pairs.groupBy("product", "other").agg(F.count("*").alias("together")).join(
        names, "other", "left_semi"), "products-together")

    purchases = bought.agg(F.sum(F.size("products"))).first()[0] or 0
    n_pairs, candidates = together.agg(F.count("*"), F.count_distinct("other")).first()
    shares, blocks = purchases // SHARE + 1, max(n_pairs // SHARE, candidates // CANDIDATES) + 1

    def dealt(rows: DataFrame, key: str, own: tuple[str, int], every: tuple[str, int]) -> GroupedData:
        """The rows by a hash of their key in one direction, and repeated in the other."""
        return rows.withColumn(own[0], F.pmod(F.xxhash64(key), F.lit(own[1])).cast("int")).withColumn(
            every[0], F.explode(F.sequence(F.lit(0), F.lit(every[1] - 1)))).groupBy("share", "block")

    customers = dealt(bought, "customer_id", ("share", shares), ("block", blocks))
    best = customers.cogroup(dealt(together, "other", ("block", blocks), ("share", shares))).applyInArrow(
        best_candidates(top), "customer_id string, best array<struct<below: long, product: string>>")
    if blocks > 1:
        best = best.groupBy("customer_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, top).alias("best"))
    return best.select("customer_id", F.posexplode("best").alias("place", "x")).select(
        "customer_id", (F.col("place") + 1).alias("rank"), "x.product", (-F.col("x.below")).alias("score"))


def forecast_demand(order_lines: DataFrame, weeks: int = 8, windows: tuple[int, ...] = (4, 8, 13, 26)) -> DataFrame:
    """Each product's weekly units: ``weeks`` past weeks beside what would have been forecast, and as many future ones.

    A forecast is the product's mean over its latest weeks. How many of them is decided
    once for all products, by the squared error over the ``weeks`` before the tested ones,
    so the test takes part in no choice. Weeks start on Monday; the last full one ends
    the past. Products that were sold at any time are forecast, with 0 if not lately.
    """
    dated = order_lines.where("created_date is not null").select(
        "product", "quantity", F.date_trunc("week", "created_date").cast("date").alias("week_start"), "created_date")
    latest = dated.agg(F.max("created_date").cast("date")).first()[0]
    if latest is None:
        return dated.selectExpr("product", "week_start", "'test' as part", "cast(quantity as bigint) as actual_units",
                                "cast(quantity as double) as forecast_units")
    last = latest - timedelta(days=latest.isoweekday() % 7 + 6)
    age = F.date_diff(F.lit(last), "week_start") / 7
    weekly = dated.groupBy("product", age.cast("int").alias("age")).agg(F.sum("quantity").alias("units"))

    def between(start: int, length: int, value: Column) -> Column:
        inside = (F.col("age") >= start) & (F.col("age") < start + length)
        return F.coalesce(F.sum(F.when(inside, value)), F.lit(0))

    units = F.col("units").cast("double")
    means = [between(start, w, units / w).alias(f"mean_{start}_{w}") for start in (0, weeks, 2 * weeks) for w in windows]
    past = F.map_from_entries(F.collect_list(F.when(F.col("age").between(0, weeks - 1), F.struct("age", "units"))))
    products = weekly.groupBy("product").agg(
        *means, between(weeks, weeks, units).alias("sum"), between(weeks, weeks, units * units).alias("squares"), past.alias("past"))
    # The squared error of a constant forecast m over n weeks is the squares' sum - 2 m sum + n m m.
    errors = [F.sum(F.col("squares") + F.col(m) * (weeks * F.col(m) - 2 * F.col("sum"))) for m in (f"mean_{2 * weeks}_{w}" for w in windows)]
    products = products.checkpoint()
    window = min(zip(products.agg(*errors).first(), windows))[1]

    ahead = F.explode(F.sequence(F.lit(1 - weeks), F.lit(weeks))).alias("week")
    rows = products.select("product", "past", f"mean_0_{window}", f"mean_{weeks}_{window}", ahead)
    tested = F.col("week") <= 0
    return rows.select(
        "product", F.date_add(F.lit(last), F.col("week") * 7).alias("week_start"),
        F.when(tested, "test").otherwise("future").alias("part"),
        F.when(tested, F.coalesce(F.try_element_at("past", -F.col("week")), F.lit(0))).cast("bigint").alias("actual_units"),
        F.when(tested, F.col(f"mean_{weeks}_{window}")).otherwise(F.col(f"mean_0_{window}")).alias("forecast_units"))
