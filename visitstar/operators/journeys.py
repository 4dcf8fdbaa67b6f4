"""Ways through the site: from page to page, from outside sites to purchases, and sessions that no person drives.

One session key can own a large share of all page views.  What depends on the
order of a session's events is therefore found within each hour of a session,
and one row for each of its hours carries the rest over to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from visitstar.functions.money import exact_money
from visitstar.functions.text import url_host
from visitstar.functions.timeparse import utc_date, window_start


def _hours() -> WindowSpec:
    """The hours of a session in order."""
    return Window.partitionBy("session_key").orderBy("hour")


def _hour() -> Column:
    return window_start(F.col("timestamp"), 3600).alias("hour")


def page_flow(pageviews: DataFrame) -> DataFrame:
    """How often each page leads to each next one, or is the last of its session, and the share of these steps.

    Replayed rows count once, and those without a time not at all.  At equal
    times pages follow each other by their URL, NULL last.
    """
    url = F.col("page_url")
    views = pageviews.distinct().where("timestamp IS NOT NULL").select("session_key", _hour(), "timestamp", "page_url")
    in_hour = Window.partitionBy("session_key", "hour").orderBy("timestamp", F.asc_nulls_last("page_url"))
    within = views.select(url.alias("from_url"), F.lead(F.struct("page_url")).over(in_hour).alias("next")).where("next IS NOT NULL")
    place = F.struct("timestamp", url.isNull().alias("unnamed"), "page_url")
    hours = views.groupBy("session_key", "hour").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    across = hours.select(F.col("last.page_url").alias("from_url"), F.lead("first").over(_hours()).alias("next"))
    steps = within.select("from_url", F.col("next.page_url").alias("to_url"), F.lit(False).alias("is_exit")).unionByName(
        across.select("from_url", F.col("next.page_url").alias("to_url"), F.col("next").isNull().alias("is_exit")))
    counts = steps.groupBy("from_url", "to_url", "is_exit").agg(F.count(F.lit(1)).alias("steps"))
    # A key that is never NULL, so that pages without a URL find their total too.
    page = F.coalesce(F.concat(F.lit("="), "from_url"), F.lit("")).alias("_page")
    totals = counts.groupBy("from_url").agg(F.sum("steps").alias("_all")).select(page, "_all")
    return counts.select("*", page).join(totals, "_page").select(
        "from_url", "to_url", "is_exit", "steps", (F.col("steps") / F.col("_all")).alias("share"))


def revenue_sources(pageviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases and their revenue in US dollars per outside host that brought the visitor.

    A page view whose referrer has another host than the page is an arrival.  A
    purchase is credited to the session's latest arrival up to its time (of
    several at once, to the first host by code points), or to none.  Replayed
    purchases count once.
    """
    came_from = url_host(F.col("referrer_url"))
    arrivals = pageviews.where("timestamp IS NOT NULL").select(
        "session_key", _hour(), "timestamp", came_from.alias("host"), url_host(F.col("page_url")).alias("own"),
    ).where("host IS NOT NULL AND NOT host <=> own").drop("own")
    usd = F.when(F.upper("currency") == "USD", exact_money(F.col("amount")))
    sales = purchases.distinct().select("session_key", _hour(), "timestamp", usd.alias("usd"), F.lit(True).alias("sale"))
    events = arrivals.unionByName(sales, allowMissingColumns=True)
    latest = F.min(F.when(F.col("host").isNotNull(), F.struct(-F.unix_micros("timestamp"), "host")))
    earlier = F.last("latest.host", ignorenulls=True).over(_hours().rowsBetween(Window.unboundedPreceding, -1))
    carried = events.groupBy("session_key", "hour").agg(latest.alias("latest")).select("session_key", "hour", earlier.alias("host"))
    # What is carried over has no time and comes first; arrivals come before purchases of the same time.
    in_hour = Window.partitionBy("session_key", "hour").orderBy("timestamp", F.asc_nulls_first("sale"), F.desc("host"))
    credited = F.last("host", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0))
    return (
        events.unionByName(carried, allowMissingColumns=True).select("sale", "usd", credited.alias("host")).where("sale")
        .groupBy("host").agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("usd"), F.lit(0)).cast("double").alias("revenue_usd"))
    )


# Words with which programs name themselves in a user agent; many also give the address of a page about them.
PROGRAMS = r"(?i)bot\b|crawler|spider|probe|monitor|headless|curl/|wget/|python-|\+https?://"


def automated_traffic(sessions: DataFrame, pageviews: DataFrame, days: int = 7, per_minute: int = 60, repeats: int = 50) -> DataFrame:
    """Sessions that a program drives, with the signs of it.

    ``declared``: a user agent of the session names a program.  ``tireless``:
    page views on at least so many ``days`` (UTC).  ``fast``: at least
    ``per_minute`` page views within one minute.  ``monotonous``: at least
    ``repeats`` page views, all of one page.  Replayed rows count once.
    """
    url = F.col("page_url")
    minutes = pageviews.distinct().groupBy("session_key", window_start(F.col("timestamp"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.count("page_url").alias("named"), F.min(url).alias("least"), F.max(url).alias("most"))
    seen = minutes.groupBy("session_key").agg(
        F.sum("n").alias("page_views"), F.size(F.collect_set(utc_date(F.col("minute")))).alias("active_days"),
        F.coalesce(F.max(F.when(F.col("minute").isNotNull(), F.col("n"))), F.lit(0)).alias("busiest_minute"),
        ((F.sum("n") == F.sum("named")) & (F.min("least") == F.max("most"))).alias("one_page"))
    agents = sessions.groupBy("session_key").agg(F.max(F.col("user_agent").rlike(PROGRAMS)).alias("declared"))
    signs = {"declared": F.col("declared"), "tireless": F.col("active_days") >= days, "fast": F.col("busiest_minute") >= per_minute,
             "monotonous": F.col("one_page") & (F.col("page_views") >= repeats)}
    found = F.array_compact(F.array(*[F.when(sign, F.lit(name)) for name, sign in signs.items()]))
    count = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return agents.join(seen, "session_key", "full").select(
        "session_key", found.alias("signs"), count("page_views", "bigint"), count("active_days", "int"), count("busiest_minute", "bigint"),
    ).where(F.size("signs") > 0)


def without_sessions(events: DataFrame, found: DataFrame) -> DataFrame:
    """Events of all sessions but those found, for instance by ``automated_traffic``."""
    return events.join(found.select(F.concat("session_key", F.lit("")).alias("_key")), F.col("session_key") == F.col("_key"), "left_anti")


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---

PAGE_FLOW_SQL = """
WITH v AS (SELECT * FROM (SELECT DISTINCT * FROM dw_pageviews) WHERE "timestamp" IS NOT NULL),
s AS (SELECT page_url AS from_url, lead(page_url) OVER w AS to_url, lead(1) OVER w IS NULL AS is_exit FROM v
      WINDOW w AS (PARTITION BY session_key ORDER BY "timestamp", page_url NULLS LAST)),
c AS (SELECT from_url, to_url, is_exit, count(*) AS steps FROM s GROUP BY ALL)
SELECT *, steps / sum(steps) OVER (PARTITION BY from_url) AS share FROM c
"""


def _host_sql(url: str) -> str:
    authority = f"regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]+)', 1)"
    return f"nullif(lower(regexp_replace(regexp_replace({authority}, '^.*@', ''), ':[0-9]*$', '')), '')"


REVENUE_SOURCES_SQL = f"""
WITH a AS (SELECT session_key, "timestamp" AS t, {_host_sql('referrer_url')} AS host, {_host_sql('page_url')} AS own FROM dw_pageviews),
p AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM dw_purchases)),
c AS (SELECT p.id, any_value(p.amount) AS amount, any_value(p.currency) AS currency, arg_min(a.host, (-epoch_us(a.t), a.host)) AS host
      FROM p LEFT JOIN a ON a.session_key = p.session_key AND a.t <= p."timestamp" AND a.host IS NOT NULL AND a.host IS DISTINCT FROM a.own
      GROUP BY p.id)
SELECT host, count(*) AS orders,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,6))) FILTER (WHERE upper(currency) = 'USD'), 0) AS DOUBLE) AS revenue_usd
FROM c GROUP BY host
"""
