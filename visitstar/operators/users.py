"""Users over all their visits: what each one did, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitstar import schemas as S
from visitstar.functions.money import exact_money
from visitstar.functions.timeparse import utc_date


def user_activity(visits: DataFrame) -> DataFrame:
    """One row per user over all visits and devices; rows that are equal in all columns count once.

    Each visit is reduced to its own counts first, so no events are exploded
    and a busy user reaches the shuffle as a few numbers per task.
    """
    usd = F.expr(f"filter(events, e -> e.event.event_type = '{S.PURCHASE}' AND upper(e.event.details.currency) = 'USD')")
    spent = F.aggregate(F.transform(usd, lambda e: exact_money(e["event"]["details"]["amount"])), F.lit(0).cast("decimal(38,6)"),
                        lambda total, amount: (total + F.coalesce(amount, F.lit(0))).cast("decimal(38,6)"))
    events = lambda kind: F.coalesce(F.size(F.expr(f"filter(events, e -> e.event.event_type = '{kind}')")), F.lit(0))
    each = visits.distinct().select(
        "user_id", "device_type", events(S.PAGE_VIEW).alias("views"), events(S.ADD_TO_CART).alias("adds"),
        events(S.PURCHASE).alias("orders"), spent.alias("spent"),
        F.array_min("events.event.timestamp").alias("first"), F.array_max("events.event.timestamp").alias("last"))
    total = lambda c: F.sum(F.greatest(F.col(c), F.lit(0))).cast("bigint")
    return each.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("device_type").alias("devices"), total("views").alias("page_views"),
        total("adds").alias("cart_additions"), total("orders").alias("orders"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("double").alias("spent_usd"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def returning_users(visits: DataFrame) -> DataFrame:
    """Users active again so many weeks after their first one, and their share of all users who began in that week.

    Weeks begin on Monday at 00:00 UTC.  A user is reduced to the set of active
    weeks, which is as long as the data's period at most.
    """
    times = visits.where("user_id IS NOT NULL").select("user_id", F.explode("events.event.timestamp").alias("time"))
    week = F.date_trunc("week", utc_date(F.col("time"))).cast("date")
    active = times.where("time IS NOT NULL").select("user_id", week.alias("week")).groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    weeks = active.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = F.call_function("div", F.date_diff("week", "cohort_week"), F.lit(7)).cast("int")
    users = weeks.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    began = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return users.withColumn("share", F.col("users") / began)


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---

USER_ACTIVITY_SQL = """
WITH v AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM lake_visits)),
e AS (SELECT id, unnest(events).event AS e FROM v),
s AS (SELECT id, count(*) FILTER (WHERE e.event_type = 'page_view') AS p, count(*) FILTER (WHERE e.event_type = 'add_item_to_cart') AS a,
             count(*) FILTER (WHERE e.event_type = 'purchase') AS o, min(e."timestamp") AS f, max(e."timestamp") AS l,
             sum(CAST(e.details.amount AS DECIMAL(38,6))) FILTER (WHERE e.event_type = 'purchase' AND upper(e.details.currency) = 'USD') AS usd
      FROM e GROUP BY id)
SELECT user_id, count(*) AS visits, count(DISTINCT device_type) AS devices, coalesce(sum(p), 0) AS page_views,
       coalesce(sum(a), 0) AS cart_additions, coalesce(sum(o), 0) AS orders, CAST(coalesce(sum(usd), 0) AS DOUBLE) AS spent_usd,
       min(f) AS first_seen, max(l) AS last_seen
FROM v LEFT JOIN s USING (id) GROUP BY user_id
"""

RETURNING_USERS_SQL = """
WITH e AS (SELECT user_id, unnest(events).event."timestamp" AS t FROM lake_visits WHERE user_id IS NOT NULL),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', t)) AS DATE) AS week FROM e WHERE t IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort FROM w GROUP BY user_id)
SELECT cohort AS cohort_week, CAST((week - cohort) / 7 AS INTEGER) AS weeks_later, count(*) AS users,
       count(*) / (SELECT count(*) FROM c x WHERE x.cohort = c.cohort) AS share
FROM w JOIN c USING (user_id) GROUP BY cohort, week
"""
