"""Whom to send offers, and purchases made under a misspelt guest code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.plans.base import job_of
from tavola.plans.loyalty import BONUS_MULTIPLIER, BONUS_PRODUCTS, PRICE_POINTS
from tavola.session import new_run_dir

SCORES = {"recency_score": "last_purchase_date", "frequency_score": "visit_days", "spend_score": "total_spent"}


def _as_number(column: str) -> Column:
    return F.unix_date(column).cast("long") if column == "last_purchase_date" else F.col(column)


def score_steps(profiles: DataFrame, levels: int = 5) -> DataFrame:
    """The lowest value that earns each score: ``measure, score, lowest``.

    A score is 1 plus the share of guests who do strictly worse, in ``levels``
    steps.  Guests are counted per value, and values are added up in stretches
    whose width grows with the value's square root: neither the number of
    stretches nor the values in one exceed about twice the root of the largest value.
    """
    values = profiles.select(F.inline(F.array(*[
        F.struct(F.lit(score).alias("measure"), _as_number(column).alias("value")) for score, column in SCORES.items()])))
    stretch = F.floor(F.sqrt(F.greatest("value", F.lit(0)))).alias("stretch")
    counts = values.groupBy("measure", stretch, "value").agg(F.count(F.lit(1)).alias("guests"))
    before = (Window.unboundedPreceding, -1)
    stretches = counts.groupBy("measure", "stretch").agg(F.sum("guests").alias("guests"))
    stretches = stretches.select(
        "measure", "stretch",
        F.coalesce(F.sum("guests").over(Window.partitionBy("measure").orderBy("stretch").rowsBetween(*before)), F.lit(0)).alias("below"),
        F.sum("guests").over(Window.partitionBy("measure")).alias("total"))
    inside = F.sum("guests").over(Window.partitionBy("measure", "stretch").orderBy("value").rowsBetween(*before))
    worse = F.col("below") + F.coalesce("inside", F.lit(0))
    return (counts.withColumn("inside", inside).join(stretches, ["measure", "stretch"])
            .groupBy("measure", (F.call_function("div", worse * levels, F.col("total")) + 1).cast("int").alias("score"))
            .agg(F.min("value").alias("lowest")))


def guest_segments(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """How recently, how often and how much each guest buys, with a score from 1 to 5 for each.

    Dated purchases of menu products count.  Guests equal in a measure have
    equal scores.  The profiles are written to the shared folder once and read
    for the scores' steps, at most five per measure, and for the answer.
    """
    days = (purchases.where("order_date IS NOT NULL").join(menu.select("product_id", "price"), "product_id")
            .groupBy("customer_id", "order_date").agg(F.sum("price").alias("spent")))
    profiles = days.groupBy("customer_id").agg(
        F.max("order_date").alias("last_purchase_date"), F.count(F.lit(1)).alias("visit_days"),
        F.coalesce(F.sum("spent"), F.lit(0)).alias("total_spent"))
    path = new_run_dir(purchases.sparkSession, "guest-profiles")
    profiles.write.parquet(path)
    profiles = purchases.sparkSession.read.schema(profiles.schema).parquet(path)
    steps = sorted((r["lowest"], r["score"], r["measure"]) for r in score_steps(profiles).collect())

    def score(measure: str) -> Column:
        reached = F.lit(1)
        for lowest, number, _ in (s for s in steps if s[2] == measure):
            reached = F.when(_as_number(SCORES[measure]) >= lowest, number).otherwise(reached)
        return reached.alias(measure)

    return profiles.select("*", *map(score, SCORES))


GUEST_SEGMENTS_SQL = """
WITH g AS (SELECT customer_id, max(order_date) AS last_purchase_date, count(DISTINCT order_date) AS visit_days,
                  CAST(coalesce(sum(price), 0) AS BIGINT) AS total_spent
           FROM purchases JOIN menu USING (product_id) WHERE order_date IS NOT NULL GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM g
"""


def code_corrections(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Guest codes that are a member's but for spaces around them and case: ``customer_id, member_id``.

    Codes that are a member's as they stand, and those alike to several members, are not corrected.
    """
    alike = F.lower(F.trim("customer_id")).alias("alike")
    owners = (members.groupBy(alike).agg(F.min("customer_id").alias("member_id"), F.max("customer_id").alias("last_id"))
              .where("member_id = last_id").select("alike", "member_id"))
    unknown = purchases.select("customer_id").distinct().join(members, "customer_id", "left_anti")
    return unknown.select("customer_id", alike).join(owners, "alike").select("customer_id", "member_id")


def corrected_purchases(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """All purchases, misspelt guest codes replaced by their member's."""
    fixed = purchases.join(code_corrections(purchases, members), "customer_id", "left")
    return fixed.withColumn("customer_id", F.coalesce("member_id", "customer_id")).select(purchases.columns)


def recover_guest_codes(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """What each member missed by purchases under a misspelt code.

    Output ``customer_id, recovered_purchases, missed_spend, missed_points``;
    points are those of :func:`tavola.plans.loyalty.loyalty_points`.
    """
    recovered = purchases.join(code_corrections(purchases, members), "customer_id").join(
        menu.select("product_id", "price"), "product_id")
    rate = F.when(F.col("product_id").isin(*BONUS_PRODUCTS), PRICE_POINTS * BONUS_MULTIPLIER).otherwise(PRICE_POINTS)
    return recovered.groupBy(F.col("member_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("recovered_purchases"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("missed_spend"),
        F.coalesce(F.sum(F.col("price") * rate), F.lit(0)).alias("missed_points"))


RECOVER_GUEST_CODES_SQL = """
WITH a AS (SELECT p.*, (SELECT CASE WHEN count(DISTINCT m.customer_id) = 1 THEN min(m.customer_id) END FROM members m
                        WHERE lower(trim(m.customer_id, ' ')) = lower(trim(p.customer_id, ' '))) AS member_id
           FROM purchases p WHERE p.customer_id NOT IN (SELECT customer_id FROM members WHERE customer_id IS NOT NULL))
SELECT member_id AS customer_id, count(*) AS recovered_purchases, CAST(coalesce(sum(price), 0) AS BIGINT) AS missed_spend,
       CAST(coalesce(sum(price * CASE WHEN product_id = 1 THEN 20 ELSE 10 END), 0) AS BIGINT) AS missed_points
FROM a JOIN menu USING (product_id) WHERE member_id IS NOT NULL GROUP BY member_id
"""


guest_segments_job = job_of(guest_segments, "purchases", "menu")
recover_guest_codes_job = job_of(recover_guest_codes, "purchases", "menu", "members")
