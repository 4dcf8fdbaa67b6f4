"""Dashboard reports over the star tables.

On the dashboard a *visit* is a page view, not a session.  Every report
aggregates with Spark's partial (map-side) aggregation, so a hot key such as
an uptime-probe session never reaches the shuffle as more than one row per
task.  Reports that need a session attribute first reduce page views to one
count per session key and only then join, so the join sees one row per key
on each side whatever the skew.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitstar.functions.money import line_total
from visitstar.functions.timeparse import utc_date
from visitstar.sinks.tables import PERIODS

OTHERS = "Others"


# --- shared building blocks ---

def ranked(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Order a report by its measure, descending; the key breaks ties (NULL last)."""
    return df.orderBy(F.desc(measure), F.asc_nulls_last(key))


def with_grand_total(grouped: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Add one ``is_total`` row, key NULL, summing each measure over all groups.

    The total is an aggregate of the grouped result, never a second scan, and
    a global aggregate always yields a row, so empty input still gets a
    total of 0.  ``is_total`` keeps a NULL group apart from the total.
    """
    totals = grouped.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(grouped.schema[m].dataType).alias(m)
                           for m in measures])
    groups = grouped.select(key, F.lit(False).alias("is_total"), *measures)
    total = totals.select(F.lit(None).cast(grouped.schema[key].dataType).alias(key),
                          F.lit(True).alias("is_total"), *measures)
    return groups.unionByName(total)


def top_n_with_others(grouped: DataFrame, n: int, key: str, measures: list[str],
                      order: list[Column], others_label: str = OTHERS) -> DataFrame:
    """Keep the first ``n - 1`` groups and fold the rest into one last row.

    With at most ``n`` groups all are kept and no fold row is added.  Only
    the ``n - 1`` leaders are ranked (a window over at most ``n - 1`` rows);
    the rest are summed by an anti-join against that small, broadcast list.
    Returns ``rank`` (1-based), the key and the measures.
    """
    leaders = grouped.orderBy(*order).limit(n - 1)
    leaders_ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    lead_keys = F.broadcast(leaders.select(F.col(key).alias("_lead")))
    rest = grouped.join(lead_keys, F.col(key).eqNullSafe(F.col("_lead")), "left_anti")
    rest_total = rest.agg(
        F.count(F.lit(1)).alias("_groups"),
        F.first(F.col(key), ignorenulls=False).alias("_only"),
        *[F.sum(m).alias(m) for m in measures],
    )
    fold = rest_total.where(F.col("_groups") > 0).select(
        F.lit(n).cast("int").alias("rank"),
        F.when(F.col("_groups") == 1, F.col("_only")).otherwise(F.lit(others_label)).alias(key),
        *[F.col(m).cast(grouped.schema[m].dataType).alias(m) for m in measures],
    )
    return leaders_ranked.select("rank", key, *measures).unionByName(fold).orderBy("rank")


def _day_start(day: _dt.date | str) -> Column:
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")


def filter_period(df: DataFrame, start, end, session_key: str | None = None,
                  time_col: str = "timestamp") -> DataFrame:
    """Rows whose time lies in [start 00:00 UTC, end 00:00 UTC), optionally of one session.

    When the table carries a partition column of its times (by hour, day,
    month or year), the matching range is added as a predicate so Spark reads
    only those partitions; the time bounds themselves reach the Parquet scan
    as pushed filters.
    """
    cond = (F.col(time_col) >= _day_start(start)) & (F.col(time_col) < _day_start(end))
    last_hour = f"{_dt.date.fromisoformat(str(end)) - _dt.timedelta(days=1)}T23"
    for column, length in PERIODS.values():
        if column in df.columns:
            cond = cond & (F.col(column) >= f"{start}T00"[:length]) & (F.col(column) <= last_hour[:length])
    if session_key is not None:
        cond = cond & (F.col("session_key") == session_key)
    return df.where(cond)


_SESSION_COLS = ("device_type", "session_id", "user_id", "geolocation", "user_agent")


def one_session_per_key(sessions: DataFrame) -> DataFrame:
    """Reduce the sessions table to one row per key.

    The key is a hash of session_id, user_id and device_type, so they agree
    on every row of a key.  When replays disagree anyway, the smallest row is
    taken whole (fields compared in the order of ``_SESSION_COLS``, NULLs
    last), so the result is deterministic and never mixes two rows.
    """
    order = []
    for c in _SESSION_COLS:
        order += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c)]
    return sessions.groupBy("session_key").agg(F.min(F.struct(*order)).alias("_s")).select(
        "session_key", *[F.col(f"_s.{c}").alias(c) for c in ("session_id", "user_id", "device_type",
                                                               "geolocation", "user_agent")])


def with_key_facts(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Events with what is known of their session: ``facts`` has one row per ``session_key``, grouped by it.

    One session key (an uptime probe) can own a large share of all events.
    Adaptive execution splits such a key over several tasks, but only where both
    sides come straight from a shuffle for the join.  ``facts`` are grouped by
    key already and would not be shuffled again, so they join by a key that is
    put together anew.
    """
    facts = facts.withColumn("_key", F.concat("session_key", F.lit(""))).drop("session_key")
    return events.join(facts, F.col("session_key") == F.col("_key"), "left").drop("_key")


# --- traffic ---

def visits_by_page(pageviews: DataFrame) -> DataFrame:
    """Page views per URL, most viewed first; a NULL URL is its own group."""
    grouped = pageviews.groupBy(F.col("page_url").alias("url")).agg(F.count(F.lit(1)).alias("visits"))
    return ranked(grouped, "visits", "url")


def visits_by_page_with_total(pageviews: DataFrame) -> DataFrame:
    grouped = pageviews.groupBy(F.col("page_url").alias("url")).agg(F.count(F.lit(1)).alias("visits"))
    return with_grand_total(grouped, "url", ["visits"]).orderBy(
        "is_total", F.desc("visits"), F.asc_nulls_last("url"))


def _views_per_key(pageviews: DataFrame) -> DataFrame:
    return pageviews.groupBy("session_key").agg(F.count(F.lit(1)).alias("views"))


def _device_counts(per_key: DataFrame, sessions: DataFrame) -> DataFrame:
    devices = sessions.groupBy("session_key").agg(F.min("device_type").alias("device_type"))
    return (
        per_key.join(devices, "session_key", "left")
        .groupBy("device_type")
        .agg(F.sum("views").cast("bigint").alias("visits"))
    )


def visits_by_device(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Page views per device type of their session; unknown keys form the NULL group."""
    return ranked(_device_counts(_views_per_key(pageviews), sessions), "visits", "device_type")


def visits_by_device_with_total(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    grouped = _device_counts(_views_per_key(pageviews), sessions)
    return with_grand_total(grouped, "device_type", ["visits"]).orderBy(
        "is_total", F.desc("visits"), F.asc_nulls_last("device_type"))


def visits_over_time(pageviews: DataFrame) -> DataFrame:
    """Page views per UTC day; NULL times form one NULL day; empty days are absent."""
    return (
        pageviews.groupBy(utc_date(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy(F.asc_nulls_last("day"))
    )


def join_sessions(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every page view with its session's attributes, one session row per key.

    Page views whose key is unknown are kept, with NULL attributes.
    """
    return with_key_facts(pageviews, one_session_per_key(sessions))


def dashboard_traffic(pageviews: DataFrame, sessions: DataFrame, start, end) -> DataFrame:
    """Page, device and day charts for a period, each with a grand total.

    One scan, no repeated branches: page views are counted per (session key,
    page, day) with map-side partial aggregation (the hot probe key collapses
    to a few rows), that small result is joined once to one device per key,
    and a single grouping-sets aggregation yields every chart row; the
    totals come from the same per-key counts.
    """
    kept = filter_period(pageviews, start, end).select(
        "session_key", "page_url", utc_date(F.col("timestamp")).alias("day"))
    fine = kept.groupBy("session_key", "page_url", "day").agg(F.count(F.lit(1)).alias("n"))
    devices = sessions.groupBy("session_key").agg(F.min("device_type").alias("device_type"))
    joined = fine.join(devices, "session_key", "left")
    sets = joined.groupingSets(
        [["page_url"], ["device_type"], ["day"]], "page_url", "device_type", "day"
    ).agg(F.sum("n").cast("bigint").alias("visits"), F.grouping_id().alias("_set"))
    # grouping_id bits: page_url=4, device_type=2, day=1 (a set bit means "not grouped").
    gid = F.col("_set")
    groups = sets.select(
        F.when(gid == 3, F.lit("page")).when(gid == 5, F.lit("device")).otherwise(F.lit("day")).alias("chart"),
        F.when(gid == 3, F.col("page_url")).when(gid == 5, F.col("device_type"))
        .otherwise(F.date_format("day", "yyyy-MM-dd")).alias("label"),
        F.lit(False).alias("is_total"),
        "visits",
    )
    # A global aggregate always yields a row, so an empty period still has
    # its three totals (0).  It reads the same per-key counts, whose shuffle
    # Spark reuses.
    totals = fine.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("visits")).select(
        F.explode(F.array(F.lit("page"), F.lit("device"), F.lit("day"))).alias("chart"),
        F.lit(None).cast("string").alias("label"),
        F.lit(True).alias("is_total"),
        "visits",
    )
    return groups.unionByName(totals)


# --- sales ---

def popular_items(cart_adds: DataFrame) -> DataFrame:
    """Cart additions and units per product name, ranked by additions."""
    return _popular(cart_adds).orderBy(*_popular_order())


def _popular_order() -> list[Column]:
    return [F.desc("additions"), F.desc("units"), F.asc_nulls_last("product_name")]


def _popular(cart_adds: DataFrame) -> DataFrame:
    return cart_adds.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("additions"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )


def popular_items_top(cart_adds: DataFrame, n: int = 15) -> DataFrame:
    """Top-``n`` bars: ``n - 1`` products plus one Others bar summing the rest."""
    return top_n_with_others(_popular(cart_adds), n, "product_name", ["additions", "units"], _popular_order())


def unnest_items(purchases: DataFrame) -> DataFrame:
    """One row per purchased item; order columns repeat and must not be summed."""
    return purchases.select(
        "session_key", "timestamp", "order_id", "currency", "amount",
        F.posexplode("items").alias("item_index", "_i"),
    ).select(
        "session_key", "timestamp", "order_id", "currency", "amount",
        F.col("item_index").cast("int").alias("item_index"),
        "_i.product_id", "_i.product_name", "_i.category", "_i.price", "_i.quantity",
    )


def _items(purchases: DataFrame, *keep: str) -> DataFrame:
    return purchases.select(*keep, F.inline("items")).select(
        *keep, "product_id", "product_name", "category", "price", "quantity",
        line_total(F.col("price"), F.col("quantity")).alias("_revenue"),
    )


def _category_totals(purchases: DataFrame) -> DataFrame:
    return _items(purchases).groupBy("category").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("double").alias("revenue"),
    )


def sales_by_category(purchases: DataFrame) -> DataFrame:
    """Units and revenue per item category; revenue summed exactly in decimal."""
    return _category_totals(purchases).orderBy(F.desc("revenue"), F.asc_nulls_last("category"))


def sales_by_category_with_total(purchases: DataFrame) -> DataFrame:
    grouped = _category_totals(purchases)
    return with_grand_total(grouped, "category", ["units", "revenue"]).orderBy(
        "is_total", F.desc("revenue"), F.asc_nulls_last("category"))


def sales_by_product(purchases: DataFrame) -> DataFrame:
    """Orders, units and revenue per product id from purchased items.

    Items are first reduced per (product, order), so counting distinct
    orders is a plain count in the second aggregation.
    """
    per_order = _items(purchases, "order_id").groupBy("product_id", "order_id").agg(
        F.min("product_name").alias("product_name"),
        F.sum("quantity").alias("units"),
        F.sum("_revenue").alias("revenue"),
    )
    return (
        per_order.groupBy("product_id")
        .agg(
            F.min("product_name").alias("product_name"),
            F.count("order_id").alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        )
        .orderBy(F.desc("units"), F.asc_nulls_last("product_id"))
    )


def dashboard_sales(cart_adds: DataFrame, purchases: DataFrame, start, end) -> DataFrame:
    """Top-15 popular items with Others, and units and revenue per category with a total."""
    top = popular_items_top(filter_period(cart_adds, start, end)).select(
        F.lit("top_items").alias("chart"), F.col("product_name").alias("label"),
        F.lit(False).alias("is_total"), "rank", "additions", "units",
        F.lit(None).cast("double").alias("revenue"),
    )
    cats = sales_by_category_with_total(filter_period(purchases, start, end)).select(
        F.lit("category").alias("chart"), F.col("category").alias("label"), "is_total",
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("bigint").alias("additions"),
        "units", "revenue",
    )
    return top.unionByName(cats)


def session_timeline(pageviews: DataFrame, cart_adds: DataFrame, purchases: DataFrame,
                     session_key) -> DataFrame:
    """All events of one session in time order (NULL times last; ties by type, then detail).

    The key equality reaches each Parquet scan as a pushed filter, so files
    clustered by session key are mostly skipped.
    """
    def part(df: DataFrame, kind: str, detail: str) -> DataFrame:
        key = session_key if isinstance(session_key, Column) else F.lit(session_key)
        return df.where(F.col("session_key") == key).select(
            F.lit(kind).alias("event_type"), "timestamp", F.col(detail).alias("detail"))

    return (
        part(pageviews, "page_view", "page_url")
        .unionByName(part(cart_adds, "add_item_to_cart", "product_id"))
        .unionByName(part(purchases, "purchase", "order_id"))
        .orderBy(F.asc_nulls_last("timestamp"), "event_type", F.asc_nulls_last("detail"))
    )


def revenue_over_time(purchases: DataFrame) -> DataFrame:
    """Orders, units and item revenue per UTC day of purchase (NULL times form one NULL day).

    Revenue is summed exactly in decimal over the items (price x quantity),
    not from the order amount, which may carry float noise.
    """
    per_order = purchases.select(
        utc_date(F.col("timestamp")).alias("day"),
        F.aggregate("items", F.lit(0).cast("bigint"),
                    lambda acc, it: acc + F.coalesce(it["quantity"], F.lit(0))).alias("_units"),
        F.aggregate("items", F.lit(0).cast("decimal(38,6)"),
                    lambda acc, it: acc + F.coalesce(line_total(it["price"], it["quantity"]),
                                                     F.lit(0).cast("decimal(38,6)"))).alias("_revenue"),
    )
    return (
        per_order.groupBy("day")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
             F.coalesce(F.sum("_revenue"), F.lit(0)).cast("double").alias("revenue"))
        .orderBy(F.asc_nulls_last("day"))
    )


FUNNEL_STEPS = ("viewed", "added", "purchased")


def conversion_funnel(pageviews: DataFrame, cart_adds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per UTC day: sessions that viewed a page, added to the cart and purchased.

    The events are first reduced to the steps that each session took on a
    day, so replays and busy sessions count once.  A rate is the share of a
    step's sessions that also took the next one that day, so it is at most 1.
    Rows with NULL time are left out.
    """
    def step(df: DataFrame, name: str) -> DataFrame:
        day = utc_date(F.col("timestamp")).alias("day")
        return df.where(F.col("timestamp").isNotNull()).select(
            day, "session_key", *[F.lit(s == name).alias(s) for s in FUNNEL_STEPS])

    events = step(pageviews, "viewed").unionByName(step(cart_adds, "added")).unionByName(
        step(purchases, "purchased"))
    sessions = events.groupBy("day", "session_key").agg(*[F.max(s).alias(s) for s in FUNNEL_STEPS])
    counts = sessions.groupBy("day").agg(
        *[F.count_if(F.col(s)).alias(s) for s in FUNNEL_STEPS],
        F.count_if(F.col("viewed") & F.col("added")).alias("_cart"),
        F.count_if(F.col("added") & F.col("purchased")).alias("_bought"))
    return counts.select(
        "day", *FUNNEL_STEPS,
        F.when(F.col("viewed") > 0, F.col("_cart") / F.col("viewed")).alias("view_to_cart"),
        F.when(F.col("added") > 0, F.col("_bought") / F.col("added")).alias("cart_to_purchase"),
    ).orderBy("day")


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---
# Each states independently what the report of the same name returns.

VISITS_BY_PAGE_SQL = """
SELECT page_url AS url, count(*) AS visits
FROM dw_pageviews GROUP BY page_url
ORDER BY visits DESC, url ASC NULLS LAST
"""

VISITS_BY_PAGE_WITH_TOTAL_SQL = """
SELECT url, is_total, visits FROM (
  SELECT page_url AS url, false AS is_total, count(*) AS visits FROM dw_pageviews GROUP BY page_url
  UNION ALL
  SELECT NULL, true, count(*) FROM dw_pageviews)
ORDER BY is_total, visits DESC, url ASC NULLS LAST
"""

_DEVICE_OF_KEY = "(SELECT session_key, min(device_type) AS device_type FROM dw_sessions GROUP BY session_key)"

VISITS_BY_DEVICE_SQL = f"""
SELECT s.device_type, count(*) AS visits
FROM dw_pageviews p LEFT JOIN {_DEVICE_OF_KEY} s ON p.session_key = s.session_key
GROUP BY s.device_type
ORDER BY visits DESC, device_type ASC NULLS LAST
"""

VISITS_BY_DEVICE_WITH_TOTAL_SQL = f"""
SELECT device_type, is_total, visits FROM (
  SELECT s.device_type, false AS is_total, count(*) AS visits
  FROM dw_pageviews p LEFT JOIN {_DEVICE_OF_KEY} s ON p.session_key = s.session_key
  GROUP BY s.device_type
  UNION ALL
  SELECT NULL, true, count(*) FROM dw_pageviews)
ORDER BY is_total, visits DESC, device_type ASC NULLS LAST
"""

VISITS_OVER_TIME_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS visits
FROM dw_pageviews GROUP BY 1 ORDER BY day ASC NULLS LAST
"""

POPULAR_ITEMS_SQL = """
SELECT product_name, count(*) AS additions, coalesce(sum(quantity), 0) AS units
FROM dw_cart_adds GROUP BY product_name
ORDER BY additions DESC, units DESC, product_name ASC NULLS LAST
"""

_POPULAR_TOP = """
WITH pop AS (
  SELECT product_name, count(*) AS additions, coalesce(sum(quantity), 0) AS units
  FROM {source} GROUP BY product_name),
r AS (SELECT *, row_number() OVER (ORDER BY additions DESC, units DESC, product_name ASC NULLS LAST) AS rk
      FROM pop),
c AS (SELECT count(*) AS n FROM pop)
SELECT CAST(rk AS INTEGER) AS rank, product_name, additions, units FROM r, c WHERE rk < {n} OR n <= {n}
UNION ALL
SELECT {n}, 'Others', sum(additions), sum(units) FROM r, c WHERE rk >= {n} AND n > {n}
"""

POPULAR_ITEMS_TOP15_SQL = _POPULAR_TOP.format(source="dw_cart_adds", n=15) + "ORDER BY rank\n"

_ITEMS = "(SELECT unnest(items) AS it FROM {source})"

_CATEGORY = """
SELECT it.category AS category,
       coalesce(sum(it.quantity), 0) AS units,
       CAST(coalesce(sum(CAST(it.price AS DECIMAL(38,6)) * it.quantity), 0) AS DOUBLE) AS revenue
FROM {items} GROUP BY it.category
"""

SALES_BY_CATEGORY_SQL = _CATEGORY.format(items=_ITEMS.format(source="dw_purchases")) + \
    "ORDER BY revenue DESC, category ASC NULLS LAST\n"

_CATEGORY_WITH_TOTAL = """
WITH g AS ({category})
SELECT category, false AS is_total, units, revenue FROM g
UNION ALL
SELECT NULL, true, coalesce(sum(units), 0), coalesce(sum(revenue), 0) FROM g
"""

SALES_BY_CATEGORY_WITH_TOTAL_SQL = _CATEGORY_WITH_TOTAL.format(
    category=_CATEGORY.format(items=_ITEMS.format(source="dw_purchases"))) + \
    "ORDER BY is_total, revenue DESC, category ASC NULLS LAST\n"

SALES_BY_PRODUCT_SQL = """
SELECT it.product_id AS product_id, min(it.product_name) AS product_name,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(it.quantity), 0) AS units,
       CAST(coalesce(sum(CAST(it.price AS DECIMAL(38,6)) * it.quantity), 0) AS DOUBLE) AS revenue
FROM (SELECT order_id, unnest(items) AS it FROM dw_purchases)
GROUP BY it.product_id
ORDER BY units DESC, product_id ASC NULLS LAST
"""

UNNEST_ITEMS_SQL = """
SELECT session_key, "timestamp", order_id, currency, amount, CAST(i - 1 AS INTEGER) AS item_index,
       items[i].product_id AS product_id, items[i].product_name AS product_name,
       items[i].category AS category, items[i].price AS price, items[i].quantity AS quantity
FROM dw_purchases, range(1, coalesce(len(items), 0) + 1) AS t(i)
"""

_PERIOD = ("\"timestamp\" >= TIMESTAMPTZ '{start} 00:00:00+00' "
           "AND \"timestamp\" < TIMESTAMPTZ '{end} 00:00:00+00'")


def filter_period_sql(start: str, end: str) -> str:
    """Reference SQL of ``filter_period`` for one period."""
    return f"SELECT * FROM dw_pageviews WHERE {_PERIOD.format(start=start, end=end)}"


def dashboard_traffic_sql(start: str, end: str) -> str:
    """Reference SQL of ``dashboard_traffic`` for one period."""
    kept = f"(SELECT * FROM dw_pageviews WHERE {_PERIOD.format(start=start, end=end)})"
    return f"""
WITH kept AS {kept},
charts AS (
  SELECT 'page' AS chart, page_url AS label, count(*) AS visits FROM kept GROUP BY page_url
  UNION ALL
  SELECT 'device', s.device_type, count(*) FROM kept p LEFT JOIN {_DEVICE_OF_KEY} s
    ON p.session_key = s.session_key GROUP BY s.device_type
  UNION ALL
  SELECT 'day', strftime(CAST(timezone('UTC', "timestamp") AS DATE), '%Y-%m-%d'), count(*) FROM kept GROUP BY 2)
SELECT chart, label, false AS is_total, visits FROM charts
UNION ALL
SELECT c.chart, NULL, true, (SELECT count(*) FROM kept)
FROM (VALUES ('page'), ('device'), ('day')) AS c(chart)
"""


def dashboard_sales_sql(start: str, end: str) -> str:
    """Reference SQL of ``dashboard_sales`` for one period."""
    period = _PERIOD.format(start=start, end=end)
    top = _POPULAR_TOP.format(source=f"(SELECT * FROM dw_cart_adds WHERE {period})", n=15)
    cats = _CATEGORY_WITH_TOTAL.format(category=_CATEGORY.format(
        items=_ITEMS.format(source=f"(SELECT * FROM dw_purchases WHERE {period})")))
    return f"""
SELECT 'top_items' AS chart, product_name AS label, false AS is_total, rank, additions, units,
       CAST(NULL AS DOUBLE) AS revenue FROM ({top})
UNION ALL
SELECT 'category', category, is_total, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), units, revenue
FROM ({cats})
"""


SESSION_TIMELINE_BUSIEST_SQL = """
WITH k AS (SELECT session_key FROM dw_pageviews GROUP BY session_key
           ORDER BY count(*) DESC, session_key ASC LIMIT 1)
SELECT * FROM (
  SELECT 'page_view' AS event_type, "timestamp", page_url AS detail FROM dw_pageviews WHERE session_key = (SELECT * FROM k)
  UNION ALL
  SELECT 'add_item_to_cart', "timestamp", product_id FROM dw_cart_adds WHERE session_key = (SELECT * FROM k)
  UNION ALL
  SELECT 'purchase', "timestamp", order_id FROM dw_purchases WHERE session_key = (SELECT * FROM k))
ORDER BY "timestamp" ASC NULLS LAST, event_type, detail ASC NULLS LAST
"""

REVENUE_OVER_TIME_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS orders,
       coalesce(sum(list_sum(list_transform(coalesce(items, []), lambda x: coalesce(x.quantity, 0)))), 0) AS units,
       CAST(coalesce(sum(coalesce(list_sum(list_transform(coalesce(items, []),
            lambda x: coalesce(CAST(x.price AS DECIMAL(38,6)) * x.quantity, 0))), 0)), 0) AS DOUBLE) AS revenue
FROM dw_purchases GROUP BY 1 ORDER BY day ASC NULLS LAST
"""

CONVERSION_FUNNEL_SQL = """
WITH s AS (
  SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS day, session_key, 'viewed' AS step
  FROM dw_pageviews WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE), session_key, 'added'
  FROM dw_cart_adds WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE), session_key, 'purchased'
  FROM dw_purchases WHERE "timestamp" IS NOT NULL),
p AS (SELECT day, session_key, list(step) AS steps FROM s GROUP BY ALL),
c AS (
  SELECT day, count(*) FILTER (WHERE list_contains(steps, 'viewed')) AS viewed,
         count(*) FILTER (WHERE list_contains(steps, 'added')) AS added,
         count(*) FILTER (WHERE list_contains(steps, 'purchased')) AS purchased,
         count(*) FILTER (WHERE list_has_all(steps, ['viewed', 'added'])) AS cart,
         count(*) FILTER (WHERE list_has_all(steps, ['added', 'purchased'])) AS bought
  FROM p GROUP BY day)
SELECT day, viewed, added, purchased,
       CASE WHEN viewed > 0 THEN cart / viewed END AS view_to_cart,
       CASE WHEN added > 0 THEN bought / added END AS cart_to_purchase
FROM c ORDER BY day
"""

JOIN_SESSIONS_SQL = """
WITH s AS (
  SELECT session_key,
         min({'a': device_type IS NULL, 'b': device_type, 'c': session_id IS NULL, 'd': session_id,
              'e': user_id IS NULL, 'f': user_id, 'g': geolocation IS NULL, 'h': geolocation,
              'i': user_agent IS NULL, 'j': user_agent}) AS r
  FROM dw_sessions GROUP BY session_key)
SELECT p.session_key, p."timestamp", p.page_url, p.referrer_url,
       s.r.d AS session_id, s.r.f AS user_id, s.r.b AS device_type, s.r.h AS geolocation, s.r.j AS user_agent
FROM dw_pageviews p LEFT JOIN s ON p.session_key = s.session_key
"""
