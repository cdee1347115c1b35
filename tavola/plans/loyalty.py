"""The restaurant's spend, favourite-dish and loyalty analyses.

Guests are told apart by their exact ``customer_id`` text: a lower-case or
space-padded variant is a different guest and matches no member.  Purchases of
products that are not on the menu drop out wherever a price or name is needed.

One guest may hold a large share of all purchases.  No analysis here windows or
sorts a guest's raw rows: purchases are first reduced per (guest, day) or per
(guest, dish) by partial aggregation, and rows are recovered by equi-joins on
(guest, day), which spread a large guest over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.numeric import exact_ratio
from tavola.operators.relational import nearest_to_anchor, rows_at_extreme
from tavola.plans import duckdb_common as q
from tavola.plans.base import job_of

PRICE_POINTS = 10          # loyalty points per currency unit
BONUS_PRODUCTS = (1,)      # product ids earning the bonus multiplier (sushi)
BONUS_MULTIPLIER = 2
PROMO_CUTOFF = "2021-01-31"


def _menu_prices(menu: DataFrame) -> DataFrame:
    return menu.select("product_id", "product_name", "price")


def _date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _points(price, product_id, points_per_unit: int, bonus_products: Sequence[int], bonus: int):
    multiplier = F.lit(points_per_unit)
    if bonus_products:
        multiplier = F.when(product_id.isin(*bonus_products), F.lit(points_per_unit * bonus)).otherwise(
            multiplier)
    return price * multiplier


# ---------------------------------------------------------------- spend and visits

def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total amount each guest spent, priced by the menu: ``customer_id, total_spent``."""
    return (purchases.join(_menu_prices(menu), "product_id", "inner")
            .groupBy("customer_id")
            .agg(F.sum("price").cast("long").alias("total_spent")))


CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase days per guest: ``customer_id, visit_count``."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_date").cast("long").alias("visit_count"))


CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, CAST(count(DISTINCT order_date) AS BIGINT) AS visit_count
FROM purchases GROUP BY customer_id
"""


def latest_purchase_day(purchases: DataFrame) -> DataFrame:
    """Each guest's purchases on their latest purchase date, ties and repeats kept."""
    return rows_at_extreme(purchases.select("customer_id", "order_date", "product_id"),
                           ["customer_id"], "order_date", largest=True)


LATEST_PURCHASE_DAY_SQL = """
SELECT customer_id, order_date, product_id FROM purchases
QUALIFY order_date = max(order_date) OVER (PARTITION BY customer_id)
"""


def first_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The dishes each guest bought on their first purchase date, repeats included.

    The first date is found over all the guest's purchases before the menu
    lookup, so a guest whose first-day dishes are all unknown is absent.
    """
    firsts = rows_at_extreme(purchases.select("customer_id", "order_date", "product_id"),
                             ["customer_id"], "order_date")
    return (firsts.join(_menu_prices(menu), "product_id", "inner")
            .select("customer_id", "order_date", "product_name"))


FIRST_PURCHASES_SQL = """
WITH firsts AS (SELECT customer_id, min(order_date) AS first_date FROM purchases GROUP BY customer_id)
SELECT p.customer_id, p.order_date, m.product_name
FROM purchases p
JOIN firsts f ON p.customer_id = f.customer_id AND p.order_date = f.first_date
JOIN menu m ON p.product_id = m.product_id
"""


# ---------------------------------------------------------------- favourites

def best_selling_product(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most-bought dish names (merged by exact name): ``product_name, num_purchased``.

    Ties go to the lower-cased name, then the name in code point order.
    """
    per_product = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = (per_product.join(_menu_prices(menu), "product_id", "inner")
                .groupBy("product_name").agg(F.sum("n").cast("long").alias("num_purchased")))
    return per_name.orderBy(F.col("num_purchased").desc(), F.lower("product_name"),
                            F.col("product_name")).limit(k)


BEST_SELLING_PRODUCT_SQL = """
SELECT m.product_name, CAST(count(*) AS BIGINT) AS num_purchased
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_name
ORDER BY num_purchased DESC, lower(m.product_name), m.product_name
LIMIT 1
"""


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each guest's most-bought dish names, all ties kept: ``customer_id, product_name, purchase_count``.

    Counts are reduced per (guest, product) before the shuffle; the per-guest
    maximum is then taken over at most one row per dish name.
    """
    per_product = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = (per_product.join(_menu_prices(menu), "product_id", "inner")
                .groupBy("customer_id", "product_name")
                .agg(F.sum("n").cast("long").alias("purchase_count")))
    best = Window.partitionBy("customer_id")
    return (per_name.withColumn("__best", F.max("purchase_count").over(best))
            .filter(F.col("purchase_count") == F.col("__best"))
            .select("customer_id", "product_name", "purchase_count"))


FAVOURITE_PRODUCTS_SQL = """
WITH counts AS (
  SELECT p.customer_id, m.product_name, count(*) AS n
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id, m.product_name)
SELECT customer_id, product_name, CAST(n AS BIGINT) AS purchase_count FROM counts
QUALIFY n = max(n) OVER (PARTITION BY customer_id)
"""


# ---------------------------------------------------------------- membership

def _daily_products(purchases: DataFrame) -> DataFrame:
    """Purchases counted per (guest, day, product): ``customer_id, order_date, product_id, n``.

    Repeated purchases collapse before any join keyed by guest, so a guest's
    rows reach that join as at most one row per day and dish.
    """
    return purchases.groupBy("customer_id", "order_date", "product_id").agg(
        F.count(F.lit(1)).alias("n"))


def _member_dates(members: DataFrame) -> DataFrame:
    return members.select("customer_id", "join_date").filter(F.col("join_date").isNotNull())


def first_member_purchase(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """The first dish each member bought on or after joining: ``customer_id, product_name``.

    The first purchase is ordered by date, then product id, and chosen before
    the menu lookup; a member whose first dish is unknown is absent.  Purchases
    are reduced to the smallest product id per (guest, day) before they meet
    the members table.
    """
    daily_first = purchases.groupBy("customer_id", "order_date").agg(
        F.min("product_id").alias("product_id"))
    after = (daily_first.join(_member_dates(members), "customer_id", "inner")
             .filter(F.col("order_date") >= F.col("join_date")))
    first = after.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "product_id")).alias("first"))
    return (first.select("customer_id", F.col("first.product_id").alias("product_id"))
            .join(_menu_prices(menu), "product_id", "inner")
            .select("customer_id", "product_name"))


FIRST_MEMBER_PURCHASE_SQL = """
WITH after_join AS (
  SELECT p.customer_id, p.order_date, p.product_id
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  WHERE b.join_date IS NOT NULL AND p.order_date >= b.join_date
  QUALIFY row_number() OVER (PARTITION BY p.customer_id ORDER BY p.order_date, p.product_id) = 1)
SELECT a.customer_id, m.product_name FROM after_join a JOIN menu m ON a.product_id = m.product_id
"""


def nearest_purchase_before_join(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's purchases on the last purchase date strictly before joining.

    Ties and repeated rows are kept.  Output ``customer_id, order_date,
    product_id, join_date``.
    """
    matched = nearest_to_anchor(purchases.select("customer_id", "order_date", "product_id"),
                                members, "customer_id", "order_date", "join_date", "backward")
    return matched.select("customer_id", "order_date", "product_id", "join_date")


NEAREST_PURCHASE_BEFORE_JOIN_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, b.join_date
FROM purchases p JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date < b.join_date
QUALIFY p.order_date = max(p.order_date) OVER (PARTITION BY p.customer_id)
"""


def last_premember_purchases(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """The dishes of :func:`nearest_purchase_before_join`, named: ``customer_id, product_name``."""
    return (nearest_purchase_before_join(purchases, members)
            .join(_menu_prices(menu), "product_id", "inner")
            .select("customer_id", "product_name"))


LAST_PREMEMBER_PURCHASES_SQL = """
WITH nearest AS (
  SELECT p.customer_id, p.product_id
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date < b.join_date
  QUALIFY p.order_date = max(p.order_date) OVER (PARTITION BY p.customer_id))
SELECT n.customer_id, m.product_name FROM nearest n JOIN menu m ON n.product_id = m.product_id
"""


def premember_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and amount each member bought strictly before joining: ``customer_id, total_items, total_amount``."""
    before = (_daily_products(purchases).join(_member_dates(members), "customer_id", "inner")
              .filter(F.col("order_date") < F.col("join_date"))
              .join(_menu_prices(menu), "product_id", "inner"))
    return before.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("total_items"),
        F.sum(F.col("price") * F.col("n")).cast("long").alias("total_amount"))


PREMEMBER_SPEND_SQL = """
SELECT p.customer_id, CAST(count(*) AS BIGINT) AS total_items, CAST(sum(m.price) AS BIGINT) AS total_amount
FROM purchases p
JOIN members b ON p.customer_id = b.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < b.join_date
GROUP BY p.customer_id
"""


# ---------------------------------------------------------------- points

def loyalty_points(purchases: DataFrame, menu: DataFrame, points_per_unit: int = PRICE_POINTS,
                   bonus_products: Sequence[int] = BONUS_PRODUCTS,
                   bonus: int = BONUS_MULTIPLIER) -> DataFrame:
    """Points per guest, members or not: ``customer_id, total_points``.

    Each purchase earns price x ``points_per_unit``, times ``bonus`` for the
    bonus product ids (sushi, by id).
    """
    priced = purchases.join(_menu_prices(menu), "product_id", "inner")
    points = _points(F.col("price"), F.col("product_id"), points_per_unit, bonus_products, bonus)
    return priced.groupBy("customer_id").agg(F.sum(points).cast("long").alias("total_points"))


LOYALTY_POINTS_SQL = """
SELECT p.customer_id,
       CAST(sum(m.price * CASE WHEN p.product_id = 1 THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                 customers: Sequence[str] | None = None, cutoff: str | dt.date = PROMO_CUTOFF,
                 window_days: int = 7, points_per_unit: int = 1,
                 bonus_products: Sequence[int] = (), bonus: int = BONUS_MULTIPLIER) -> DataFrame:
    """Members' points through ``cutoff`` with a doubling window after joining.

    Purchases of members (``customers`` restricts them; None means all) dated
    on or before the cutoff count, including those before joining.  A purchase
    earns price x ``points_per_unit``, times ``bonus`` when dated from the join
    date through join date + ``window_days`` (both ends included) or when its
    product is a bonus product; the doublings never stack.  A NULL join date
    never doubles.  The defaults reproduce the original analysis: an eight-day
    window, one point per unit and no product bonus.
    """
    member_rows = members.select("customer_id", "join_date")
    if customers is not None:
        member_rows = member_rows.filter(F.col("customer_id").isin(*customers))
    counted = (_daily_products(purchases.filter(F.col("order_date") <= F.lit(_date(cutoff))))
               .join(member_rows, "customer_id", "inner")
               .join(_menu_prices(menu), "product_id", "inner"))
    in_window = F.col("order_date").between(F.col("join_date"),
                                            F.date_add(F.col("join_date"), window_days))
    doubled = in_window
    if bonus_products:
        doubled = in_window | F.col("product_id").isin(*bonus_products)
    multiplier = F.when(doubled, F.lit(points_per_unit * bonus)).otherwise(F.lit(points_per_unit))
    return counted.groupBy("customer_id").agg(
        F.sum(F.col("price") * multiplier * F.col("n")).cast("long").alias("total_points"))


def promo_points_intended(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                          customers: Sequence[str] | None = None,
                          cutoff: str | dt.date = PROMO_CUTOFF) -> DataFrame:
    """Promotion points as the question intends: 10 per unit, x2 in the first seven days or for sushi."""
    return promo_points(purchases, menu, members, customers=customers, cutoff=cutoff,
                        window_days=6, points_per_unit=PRICE_POINTS,
                        bonus_products=BONUS_PRODUCTS, bonus=BONUS_MULTIPLIER)


PROMO_POINTS_SQL = """
SELECT p.customer_id,
       CAST(sum(m.price * CASE WHEN p.order_date BETWEEN b.join_date AND b.join_date + 7
                               THEN 2 ELSE 1 END) AS BIGINT) AS total_points
FROM purchases p
JOIN members b ON p.customer_id = b.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date <= DATE '2021-01-31'
GROUP BY p.customer_id
"""

PROMO_POINTS_INTENDED_SQL = """
SELECT p.customer_id,
       CAST(sum(m.price * CASE WHEN p.order_date BETWEEN b.join_date AND b.join_date + 6
                                    OR p.product_id = 1
                               THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM purchases p
JOIN members b ON p.customer_id = b.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date <= DATE '2021-01-31'
GROUP BY p.customer_id
"""


# ---------------------------------------------------------------- membership status

def _with_membership(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    joined = (purchases.join(_menu_prices(menu), "product_id", "inner")
              .join(members.select("customer_id", "join_date"), "customer_id", "left"))
    status = F.when(F.col("join_date").isNotNull() & (F.col("join_date") <= F.col("order_date")),
                    F.lit("Y")).otherwise(F.lit("N"))
    return joined.select("customer_id", "order_date", "product_name", "price",
                         status.alias("member_status"))


def purchases_with_membership(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                              sort: bool = True) -> DataFrame:
    """Every priced purchase with dish, price and 'Y'/'N' membership at the time.

    Ordered by ``customer_id, order_date`` unless ``sort=False``; the sort is a
    range shuffle on both columns, so a large guest is split by date.
    """
    rows = _with_membership(purchases, menu, members)
    return rows.orderBy("customer_id", "order_date") if sort else rows


PURCHASES_WITH_MEMBERSHIP_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN b.join_date IS NOT NULL AND b.join_date <= p.order_date THEN 'Y' ELSE 'N' END
         AS member_status
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
LEFT JOIN members b ON p.customer_id = b.customer_id
"""


def member_purchase_ranking(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """:func:`purchases_with_membership` rows plus the dense rank of each member-era date.

    Purchases are reduced to distinct (guest, date) pairs before they meet the
    members, so the rank sees at most one row per day per guest; it is joined back on (guest, date); 'N' rows
    get NULL.
    """
    on_menu = purchases.join(menu.select("product_id"), "product_id", "left_semi")
    days = on_menu.select("customer_id", "order_date").distinct()
    ranked = (days.join(members, "customer_id").where(F.col("join_date") <= F.col("order_date"))
              .select("customer_id", "order_date", F.lit("Y").alias("member_status"), F.dense_rank().over(
                  Window.partitionBy("customer_id").orderBy("order_date")).cast("int").alias("ranking")))
    rows = _with_membership(purchases, menu, members)
    return (rows.join(ranked, ["customer_id", "order_date", "member_status"], "left")
            .select("customer_id", "order_date", "product_name", "price", "member_status", "ranking"))


MEMBER_PURCHASE_RANKING_SQL = """
WITH era AS (
  SELECT DISTINCT customer_id, order_date FROM purchases JOIN members USING (customer_id)
  WHERE order_date >= join_date AND product_id IN (SELECT product_id FROM menu))
SELECT p.customer_id, p.order_date, product_name, price,
       CASE WHEN e.customer_id IS NULL THEN 'N' ELSE 'Y' END AS member_status,
       CASE WHEN e.customer_id IS NOT NULL THEN CAST((
         SELECT count(*) FROM era d WHERE d.customer_id = p.customer_id AND d.order_date <= p.order_date) AS INTEGER) END AS ranking
FROM purchases p JOIN menu USING (product_id)
LEFT JOIN era e ON e.customer_id = p.customer_id AND e.order_date = p.order_date
"""


# ---------------------------------------------------------------- profiles

def _daily_guest_activity(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per (guest, day): on-menu purchases, their spend and their points."""
    priced = purchases.join(menu.select("product_id", "price", F.lit(1).alias("on_menu")),
                            "product_id", "left")
    points = _points(F.col("price"), F.col("product_id"), PRICE_POINTS, BONUS_PRODUCTS,
                     BONUS_MULTIPLIER)
    return priced.groupBy("customer_id", "order_date").agg(
        F.count("on_menu").alias("n_menu"),
        F.sum("price").alias("spend"),
        F.sum(points).alias("points"))


def guest_loyalty_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One row per guest in purchases or members: membership, spend, visits, points, pre-member spend.

    Purchases are reduced per (guest, day) first, so the join to members and
    the per-guest aggregation see at most one row per guest and day.
    """
    daily = _daily_guest_activity(purchases, menu)
    member_rows = members.select("customer_id", "join_date")
    before = F.col("order_date") < F.col("join_date")
    per_guest = (daily.join(member_rows, "customer_id", "left")
                 .groupBy("customer_id").agg(
                     F.sum("n_menu").alias("n_menu"),
                     F.sum("spend").alias("spend"),
                     F.count("order_date").alias("visit_count"),
                     F.sum("points").alias("points"),
                     F.sum(F.when(before, F.col("n_menu"))).alias("pre_items"),
                     F.sum(F.when(before, F.col("spend"))).alias("pre_amount"),
                     F.min("order_date").alias("first_purchase_date"),
                     F.max("order_date").alias("last_purchase_date")))
    profile = per_guest.join(member_rows.withColumn("is_member", F.lit(True)), "customer_id", "full")
    n_menu = F.coalesce("n_menu", F.lit(0))
    pre_items = F.coalesce("pre_items", F.lit(0))
    return profile.select(
        "customer_id",
        F.coalesce("is_member", F.lit(False)).alias("is_member"),
        "join_date",
        F.when(n_menu == 0, F.lit(0)).otherwise(F.col("spend")).cast("long").alias("total_spent"),
        F.coalesce("visit_count", F.lit(0)).cast("long").alias("visit_count"),
        F.when(n_menu == 0, F.lit(0)).otherwise(F.col("points")).cast("long").alias("total_points"),
        pre_items.cast("long").alias("premember_items"),
        F.when(pre_items == 0, F.lit(0)).otherwise(F.col("pre_amount")).cast("long")
        .alias("premember_amount"),
        "first_purchase_date",
        "last_purchase_date",
    )


GUEST_LOYALTY_PROFILE_SQL = """
WITH guests AS (SELECT customer_id FROM purchases UNION SELECT customer_id FROM members),
priced AS (
  SELECT p.customer_id, p.order_date, p.product_id, m.price, m.product_id IS NOT NULL AS on_menu
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id),
agg AS (
  SELECT x.customer_id,
         count(*) FILTER (WHERE on_menu) AS n_menu,
         sum(price) AS spend,
         count(DISTINCT order_date) AS visits,
         sum(price * CASE WHEN product_id = 1 THEN 20 ELSE 10 END) AS points,
         count(*) FILTER (WHERE on_menu AND order_date < b.join_date) AS pre_items,
         sum(price) FILTER (WHERE order_date < b.join_date) AS pre_amount,
         min(order_date) AS first_d, max(order_date) AS last_d
  FROM priced x LEFT JOIN members b ON x.customer_id = b.customer_id
  GROUP BY x.customer_id)
SELECT g.customer_id, b.customer_id IS NOT NULL AS is_member, b.join_date,
       CAST(CASE WHEN coalesce(a.n_menu, 0) = 0 THEN 0 ELSE a.spend END AS BIGINT) AS total_spent,
       CAST(coalesce(a.visits, 0) AS BIGINT) AS visit_count,
       CAST(CASE WHEN coalesce(a.n_menu, 0) = 0 THEN 0 ELSE a.points END AS BIGINT) AS total_points,
       CAST(coalesce(a.pre_items, 0) AS BIGINT) AS premember_items,
       CAST(CASE WHEN coalesce(a.pre_items, 0) = 0 THEN 0 ELSE a.pre_amount END AS BIGINT)
         AS premember_amount,
       a.first_d AS first_purchase_date, a.last_d AS last_purchase_date
FROM guests g
LEFT JOIN agg a ON g.customer_id = a.customer_id
LEFT JOIN members b ON g.customer_id = b.customer_id
"""


def product_performance(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per menu product, bought or not: purchases, guests, revenue and the members' share.

    Purchases are reduced per (guest, day, product) before the join to members.
    """
    reduced = _daily_products(purchases)
    member_era = F.col("join_date").isNotNull() & (F.col("join_date") <= F.col("order_date"))
    per_product = (reduced.join(members.select("customer_id", "join_date"), "customer_id", "left")
                   .groupBy("product_id").agg(
                       F.sum("n").alias("n"),
                       F.count_distinct("customer_id").alias("g"),
                       F.sum(F.when(member_era, F.col("n")).otherwise(F.lit(0))).alias("y")))
    joined = _menu_prices(menu).join(per_product, "product_id", "left")
    n = F.coalesce("n", F.lit(0)).cast("long")
    y = F.coalesce("y", F.lit(0)).cast("long")
    return joined.select(
        "product_id", "product_name",
        n.alias("purchases"),
        F.coalesce("g", F.lit(0)).cast("long").alias("guests"),
        (F.col("price").cast("long") * n).alias("revenue"),
        y.alias("member_purchases"),
        F.when(n > 0, y.cast("double") / n.cast("double")).alias("member_share"),
    )


PRODUCT_PERFORMANCE_SQL = """
WITH s AS (
  SELECT p.product_id, count(*) AS n, count(DISTINCT p.customer_id) AS g,
         count(*) FILTER (WHERE b.join_date IS NOT NULL AND b.join_date <= p.order_date) AS y
  FROM purchases p LEFT JOIN members b ON p.customer_id = b.customer_id
  GROUP BY p.product_id)
SELECT m.product_id, m.product_name,
       CAST(coalesce(s.n, 0) AS BIGINT) AS purchases,
       CAST(coalesce(s.g, 0) AS BIGINT) AS guests,
       CAST(m.price AS BIGINT) * CAST(coalesce(s.n, 0) AS BIGINT) AS revenue,
       CAST(coalesce(s.y, 0) AS BIGINT) AS member_purchases,
       CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(s.y AS DOUBLE) / CAST(s.n AS DOUBLE) END AS member_share
FROM menu m LEFT JOIN s ON m.product_id = s.product_id
"""


def member_cohort_activity(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members by join month: active members and spend in each month after joining.

    Output ``cohort_month, months_since_join, cohort_size, active_members, spend``.
    """
    cohorts = (_member_dates(members)
               .withColumn("cohort_month", F.trunc("join_date", "month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    daily = (purchases.join(_menu_prices(menu), "product_id", "inner")
             .filter(F.col("order_date").isNotNull())
             .groupBy("customer_id", "order_date").agg(F.sum("price").alias("spend")))
    months = ((F.year("order_date") - F.year("join_date")) * 12
              + F.month("order_date") - F.month("join_date")).cast("int")
    activity = (daily.join(cohorts, "customer_id", "inner")
                .filter(F.col("order_date") >= F.col("join_date"))
                .groupBy("cohort_month", months.alias("months_since_join"))
                .agg(F.count_distinct("customer_id").cast("long").alias("active_members"),
                     F.sum("spend").cast("long").alias("spend")))
    return (activity.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "months_since_join", "cohort_size", "active_members", "spend"))


MEMBER_COHORT_ACTIVITY_SQL = """
WITH mem AS (
  SELECT customer_id, join_date, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month
  FROM members WHERE join_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM mem GROUP BY cohort_month),
act AS (
  SELECT mem.cohort_month,
         CAST((year(p.order_date) - year(mem.join_date)) * 12
              + month(p.order_date) - month(mem.join_date) AS INTEGER) AS months_since_join,
         p.customer_id, m.price
  FROM purchases p
  JOIN mem ON p.customer_id = mem.customer_id
  JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date >= mem.join_date)
SELECT a.cohort_month, a.months_since_join, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(DISTINCT a.customer_id) AS BIGINT) AS active_members,
       CAST(sum(a.price) AS BIGINT) AS spend
FROM act a JOIN sizes s ON a.cohort_month = s.cohort_month
GROUP BY a.cohort_month, a.months_since_join, s.cohort_size
"""


# ---------------------------------------------------------------- jobs

def menu_price_changes(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Spend and points at the prices in force: ``customer_id, total_spent, total_points, unpriced_purchases``.

    A price holds from its first day until the product's next one.  Purchases
    without a day, from before the first price, or made while the product was off
    the menu are counted as unpriced; products that never had a price are left
    out.  Every product has one period for each day, so a purchase meets one price.
    """
    beginning = F.lit("0001-01-01").cast("date")
    never = prices.select("product_id", beginning.alias("valid_from"), F.lit(None).cast("int").alias("price"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    periods = prices.unionByName(never).distinct().withColumn("valid_to", following)
    bought = (purchases.groupBy("customer_id", "product_id", F.coalesce("order_date", beginning).alias("day"))
              .agg(F.count(F.lit(1)).alias("n")))
    spent, points = F.col("n") * F.col("price"), F.when(F.col("product_id") == 1, 20).otherwise(10)
    return (bought.join(periods, "product_id")
            .where((F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
            .groupBy("customer_id").agg(
                F.sum(spent).alias("total_spent"), F.sum(spent * points).alias("total_points"),
                F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("unpriced_purchases")))


MENU_PRICE_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT product_id, valid_from, price FROM menu_prices),
p AS (SELECT * FROM purchases WHERE product_id IN (SELECT product_id FROM m))
SELECT customer_id, CAST(sum(price) AS BIGINT) AS total_spent,
       CAST(sum(price * CASE WHEN p.product_id = 1 THEN 20 ELSE 10 END) AS BIGINT) AS total_points,
       CAST(count(*) - count(price) AS BIGINT) AS unpriced_purchases
FROM p ASOF LEFT JOIN m ON p.product_id = m.product_id AND p.order_date >= m.valid_from
GROUP BY customer_id
"""


customer_spend_job = job_of(customer_spend, "purchases", "menu")
customer_visit_days_job = job_of(customer_visit_days, "purchases")
latest_purchase_day_job = job_of(latest_purchase_day, "purchases")
first_purchases_job = job_of(first_purchases, "purchases", "menu")
best_selling_product_job = job_of(best_selling_product, "purchases", "menu")
favourite_products_job = job_of(favourite_products, "purchases", "menu")
first_member_purchase_job = job_of(first_member_purchase, "purchases", "members", "menu")
nearest_purchase_before_join_job = job_of(nearest_purchase_before_join, "purchases", "members")
last_premember_purchases_job = job_of(last_premember_purchases, "purchases", "members", "menu")
premember_spend_job = job_of(premember_spend, "purchases", "members", "menu")
loyalty_points_job = job_of(loyalty_points, "purchases", "menu")
promo_points_job = job_of(promo_points, "purchases", "menu", "members")
promo_points_intended_job = job_of(promo_points_intended, "purchases", "menu", "members")
purchases_with_membership_job = job_of(purchases_with_membership, "purchases", "menu", "members")
member_purchase_ranking_job = job_of(member_purchase_ranking, "purchases", "menu", "members")
guest_loyalty_profile_job = job_of(guest_loyalty_profile, "purchases", "menu", "members")
product_performance_job = job_of(product_performance, "purchases", "menu", "members")
member_cohort_activity_job = job_of(member_cohort_activity, "purchases", "menu", "members")


def guest_repeat_rate(purchases: DataFrame, windows: Sequence[int] = (30, 90)) -> DataFrame:
    """Per month of first purchase: guests, and the share that bought again within 30 and 90 days.

    Output ``cohort_month, guests`` and, for each window, ``observed_n`` (guests
    whose ``n`` days were over by the last purchase date of the table),
    ``returned_n`` and ``repeat_n_percent`` of these; the share is NULL where no
    guest's days are over.  A return is a purchase on a later day, products known
    or not.  Purchases are reduced to distinct (guest, day) pairs first, so the
    join of a guest's days with its first day sees at most one row per day.
    """
    days = (purchases.filter(F.col("order_date").isNotNull())
            .select("customer_id", "order_date").distinct())
    firsts = days.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    nexts = (days.join(firsts, "customer_id", "inner")
             .filter(F.col("order_date") > F.col("first_date"))
             .groupBy("customer_id").agg(F.min("order_date").alias("next_date")))
    last = purchases.agg(F.max("order_date").alias("last_date"))
    guests = (firsts.join(nexts, "customer_id", "left").join(F.broadcast(last))
              .select(F.trunc("first_date", "month").alias("cohort_month"),
                      F.datediff("next_date", "first_date").alias("gap"),
                      F.datediff("last_date", "first_date").alias("age")))
    counts = [F.count(F.when(test, 1)).cast("long").alias(name) for n in windows for name, test in (
        (f"observed_{n}", F.col("age") >= n), (f"returned_{n}", (F.col("age") >= n) & (F.col("gap") <= n)))]
    per_cohort = guests.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("guests"), *counts)
    shares = {n: F.when(F.col(f"observed_{n}") > 0, exact_ratio(
        F.col(f"returned_{n}") * F.lit(100), F.greatest(F.col(f"observed_{n}"), F.lit(1)), 2)) for n in windows}
    return per_cohort.select("cohort_month", "guests", *[c for n in windows for c in (
        F.col(f"observed_{n}"), F.col(f"returned_{n}"), shares[n].alias(f"repeat_{n}_percent"))])


GUEST_REPEAT_RATE_SQL = f"""
WITH firsts AS (SELECT customer_id, min(order_date) AS first_date, (SELECT max(order_date) FROM purchases) - min(order_date) AS age
                FROM purchases WHERE order_date IS NOT NULL GROUP BY customer_id),
g AS (SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month, age,
             (SELECT min(order_date) FROM purchases p
              WHERE p.customer_id = f.customer_id AND p.order_date > f.first_date) - first_date AS gap FROM firsts f),
c AS (SELECT cohort_month, count(*) AS guests,
             count(*) FILTER (WHERE age >= 30) AS o30, count(*) FILTER (WHERE age >= 30 AND gap <= 30) AS r30,
             count(*) FILTER (WHERE age >= 90) AS o90, count(*) FILTER (WHERE age >= 90 AND gap <= 90) AS r90
      FROM g GROUP BY cohort_month)
SELECT cohort_month, CAST(guests AS BIGINT) AS guests,
       CAST(o30 AS BIGINT) AS observed_30, CAST(r30 AS BIGINT) AS returned_30,
       CASE WHEN o30 > 0 THEN {q.ratio('r30 * 100', 'greatest(o30, 1)', 2)} END AS repeat_30_percent,
       CAST(o90 AS BIGINT) AS observed_90, CAST(r90 AS BIGINT) AS returned_90,
       CASE WHEN o90 > 0 THEN {q.ratio('r90 * 100', 'greatest(o90, 1)', 2)} END AS repeat_90_percent
FROM c
"""

guest_repeat_rate_job = job_of(guest_repeat_rate, "purchases")
menu_price_changes_job = job_of(menu_price_changes, "purchases", "menu_prices")
