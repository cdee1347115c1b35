"""Whether guests come back, and whether membership makes them spend more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.plans.base import job_of


def next_visit_curve(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """The share of visits after which a guest stays away longer than a number of days.

    Output ``member_status, days, at_risk, returned, away_share``.  A guest's latest
    visit has no next one yet: it counts as not returned for as long as it could be
    watched, up to the latest purchase of all (the Kaplan-Meier estimate).  Visits are
    counted per wait first, so the curve is drawn from one row per number of days.
    """
    visits = purchases.filter("order_date IS NOT NULL").select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = visits.withColumn("wait", F.datediff(following, "order_date")).join(
        members.select("customer_id", "join_date"), "customer_id", "left")
    counts = waits.groupBy(
        F.when(F.col("join_date") <= F.col("order_date"), "Y").otherwise("N").alias("member_status"), "wait",
        F.when(F.col("wait").isNull(), F.col("order_date")).alias("open_since")).agg(F.count(F.lit(1)).alias("visits"))
    # Whoever bought on the latest day has an open visit on it.
    watched = F.datediff(F.max("open_since").over(Window.partitionBy()), "open_since")
    by_days = counts.withColumn("days", F.coalesce("wait", watched)).groupBy("member_status", "days").agg(
        F.sum("visits").alias("visits"), F.sum(F.when(F.col("wait").isNotNull(), F.col("visits"))).alias("returned"))
    longest_first = Window.partitionBy("member_status").orderBy(F.desc("days"))
    steps = by_days.withColumn("at_risk", F.sum("visits").over(longest_first)).filter("returned IS NOT NULL")
    so_far = Window.partitionBy("member_status").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("member_status", "days", "at_risk", "returned",
                        F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("away_share"))


NEXT_VISIT_CURVE_SQL = """
WITH v AS (SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL),
w AS (SELECT CASE WHEN m.join_date <= v.order_date THEN 'Y' ELSE 'N' END AS member_status,
             lead(order_date) OVER (PARTITION BY v.customer_id ORDER BY order_date) - order_date AS wait,
             (SELECT max(order_date) FROM purchases) - order_date AS watched
      FROM v LEFT JOIN members m ON v.customer_id = m.customer_id),
d AS (SELECT DISTINCT member_status, wait AS days FROM w WHERE wait IS NOT NULL),
r AS (SELECT d.member_status, d.days, count(*) AS at_risk, count(*) FILTER (w.wait = d.days) AS returned
      FROM d JOIN w ON d.member_status = w.member_status AND coalesce(w.wait, w.watched) >= d.days GROUP BY ALL)
SELECT member_status, CAST(days AS INTEGER) AS days, at_risk, returned,
       list_reduce(list(1 - returned / at_risk) OVER (PARTITION BY member_status ORDER BY days), lambda a, b: a * b) AS away_share
FROM r
"""


def membership_effect(purchases: DataFrame, menu: DataFrame, members: DataFrame, span_days: int = 28) -> DataFrame:
    """Members' spend before and after joining, set against other guests' spend over the same days.

    Output ``join_month, members, spend_before, spend_after, others_before,
    others_after, effect``: means per guest over the ``span_days`` before and from the
    day of joining.  Members whose spans reach beyond the recorded purchases are left
    out.  Other guests' spend is added up per day once and looked up for each joining
    date, so no member is compared with every guest.
    """
    codes = members.select("customer_id")
    known = purchases.join(codes.withColumn("is_member", F.lit(True)), "customer_id", "left")
    first, last, others = known.agg(
        F.min("order_date"), F.max("order_date"), F.count_distinct(F.when(F.col("is_member").isNull(), F.col("customer_id")))).first()
    counted = members.filter((F.date_sub("join_date", span_days) >= F.lit(first)) & (F.date_add("join_date", span_days - 1) <= F.lit(last)))
    joined = counted.groupBy("join_date").agg(F.count(F.lit(1)).alias("members"))

    def before_and_after(spend: DataFrame, names: tuple[str, str]) -> DataFrame:
        """Spend per joining date on the days before it and from it on; ``days`` counts from the joining date."""
        near = spend.filter(F.col("days").between(-span_days, span_days - 1))
        return near.groupBy("join_date").agg(*(F.sum(F.when(side, F.col("spent"))).alias(n) for side, n in zip((F.col("days") < 0, F.col("days") >= 0), names)))

    daily = (purchases.join(menu.select("product_id", "price"), "product_id")
             .groupBy("customer_id", "order_date").agg(F.sum("price").alias("spent")))
    own = daily.join(counted.select("customer_id", "join_date"), "customer_id").withColumn("days", F.datediff("order_date", "join_date"))
    per_day = daily.join(codes, "customer_id", "left_anti").groupBy("order_date").agg(F.sum("spent").alias("spent"))
    spans = joined.select("join_date", F.explode(F.sequence(F.lit(-span_days), F.lit(span_days - 1))).alias("days"))
    around = spans.withColumn("order_date", F.date_add("join_date", F.col("days"))).join(per_day, "order_date")
    totals = (joined.join(before_and_after(own, ("own_before", "own_after")), "join_date", "left")
              .join(before_and_after(around, ("all_before", "all_after")), "join_date", "left").na.fill(0)
              .groupBy(F.trunc("join_date", "month").alias("join_month"))
              .agg(F.sum("members").alias("members"), *(F.sum(c).alias(c) for c in ("own_before", "own_after")),
                   *(F.sum(F.col(c) * F.col("members")).alias(c) for c in ("all_before", "all_after"))))
    # Every member is set against all other guests, so their means are taken over pairs of both.
    pairs = F.nullif(F.col("members") * others, F.lit(0))
    return totals.select(
        "join_month", "members", (F.col("own_before") / F.col("members")).alias("spend_before"), (F.col("own_after") / F.col("members")).alias("spend_after"),
        (F.col("all_before") / pairs).alias("others_before"), (F.col("all_after") / pairs).alias("others_after"),
    ).withColumn("effect", F.expr("(spend_after - spend_before) - (others_after - others_before)"))


MEMBERSHIP_EFFECT_SQL = """
WITH s AS (SELECT customer_id, order_date, price FROM purchases JOIN menu USING (product_id)),
o AS (SELECT count(DISTINCT customer_id) AS n FROM purchases WHERE customer_id NOT IN (SELECT customer_id FROM members)),
m AS (SELECT customer_id, join_date FROM members
      WHERE join_date - 28 >= (SELECT min(order_date) FROM purchases) AND join_date + 27 <= (SELECT max(order_date) FROM purchases)),
own AS (SELECT m.customer_id, join_date, coalesce(sum(price) FILTER (order_date < join_date), 0) AS b,
               coalesce(sum(price) FILTER (order_date >= join_date), 0) AS a
        FROM m LEFT JOIN s ON s.customer_id = m.customer_id AND order_date BETWEEN join_date - 28 AND join_date + 27 GROUP BY ALL),
rest AS (SELECT join_date, coalesce(sum(price) FILTER (order_date < join_date), 0) AS b,
                coalesce(sum(price) FILTER (order_date >= join_date), 0) AS a
         FROM (SELECT DISTINCT join_date FROM m)
         LEFT JOIN (SELECT * FROM s WHERE customer_id NOT IN (SELECT customer_id FROM members)) s
           ON order_date BETWEEN join_date - 28 AND join_date + 27 GROUP BY ALL),
t AS (SELECT CAST(date_trunc('month', join_date) AS DATE) AS join_month, count(*) AS members,
             sum(own.b) / count(*) AS spend_before, sum(own.a) / count(*) AS spend_after,
             sum(rest.b) / nullif(count(*) * any_value(o.n), 0) AS others_before,
             sum(rest.a) / nullif(count(*) * any_value(o.n), 0) AS others_after
      FROM own JOIN rest USING (join_date), o GROUP BY 1)
SELECT *, (spend_after - spend_before) - (others_after - others_before) AS effect FROM t
"""


next_visit_curve_job = job_of(next_visit_curve, "purchases", "members")
membership_effect_job = job_of(membership_effect, "purchases", "menu", "members")
