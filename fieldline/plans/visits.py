"""Visit reports: schedule compliance, visits without purchase, buyers, recency, routes.

The visit schedule lives on the store master as space-separated weekday tokens.
It is exploded once into (rep, store, day) rows, a table the size of the store
master, and joined to visits on all three keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start, weekday_abbr
from ..functions.numbers import exact_percent
from ..functions.text import explode_tokens, tokens
from ..operators.filters import live_rows
from ..operators.joins import align, lookup
from ..operators.windows import last_event_date
from ..session import cut_lineage
from ..sources.tables import Tables
from .facts import active_stores, build_order_facts, kept_forms, latest_outlets, store_remap

EARTH_RADIUS_KM = 6371.0


def schedule(outlets: DataFrame) -> DataFrame:
    """Distinct (salerep_id, store_id, day) from every store row's visit-day tokens."""
    s = outlets.where(F.col("visitday_id").isNotNull() & F.col("salerep_id").isNotNull())
    return explode_tokens(s, "visitday_id", "day").select("salerep_id", "store_id", "day").distinct()


def visit_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Planned and unplanned visits per rep and month of the visit's start time."""
    t = Tables(spark, root)
    v = (t.visit_checkins.where((F.col("marked_as_deleted") == 0) & F.col("staff_id").isNotNull()
                                & F.col("starttime").isNotNull()).dropDuplicates())
    v = v.select("staff_id", "store_id", "starttime", weekday_abbr(F.to_date("starttime")).alias("_day"))
    plan = schedule(t.outlets).select(F.col("salerep_id").alias("_rep"), F.col("store_id").alias("_sid"),
                                      F.col("day").alias("_pday"), F.lit(True).alias("_planned"))
    j = v.join(plan, (v["staff_id"] == plan["_rep"]) & (v["store_id"] == plan["_sid"])
               & (v["_day"] == plan["_pday"]), "left")
    planned = F.coalesce(F.col("_planned"), F.lit(False))
    return (j.groupBy("staff_id", F.year("starttime").alias("year"), F.month("starttime").alias("month"))
            .agg(F.count_if(planned).alias("visit_plan"), F.count_if(~planned).alias("visit_out")))


def schedule_size(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled store visits per rep and weekday, plus each rep's whole-week total."""
    t = Tables(spark, root)
    s = schedule(t.outlets)
    # one aggregate: per (rep, day) and per rep
    agg = s.groupingSets([[F.col("salerep_id"), F.col("day")], [F.col("salerep_id")]], "salerep_id", "day").agg(
        F.count(F.lit(1)).alias("planned"), F.grouping("day").alias("_g"))
    return agg.select("salerep_id", F.when(F.col("_g") == 1, F.lit("Week")).otherwise(F.col("day")).alias("day"),
                      "planned")


def live_visits(t: Tables) -> DataFrame:
    """Check-ins of production accounts that were not deleted, exact repeats once."""
    return live_rows(t.visit_checkins).dropDuplicates()


def visit_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per rep and day: visited stores, buying stores and visited-minus-buying where positive."""
    t = Tables(spark, root)
    keys = ["staff_id", "work_date"]
    v = live_visits(t).where(F.col("staff_id").isNotNull() & F.col("store_id").isNotNull())
    o = kept_forms(t.order_forms).where(F.col("staff_id").isNotNull() & F.col("store_id").isNotNull())
    visited = v.groupBy(*keys).agg(F.count_distinct("store_id").alias("visited"))
    buying = o.groupBy(*keys).agg(F.count_distinct("store_id").alias("buying"))
    out = visited.join(buying, keys, "left").withColumn("buying", F.coalesce("buying", F.lit(0)).cast("bigint"))
    out = out.withColumn("not_bought", F.col("visited") - F.col("buying"))
    return out.where(F.col("not_bought") > 0).select("staff_id", "work_date", "visited", "buying", "not_bought")


def visit_purchase_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each visited (rep, store, day), flagged when the rep took an order there that day."""
    t = Tables(spark, root)
    keys = ["staff_id", "store_id", "work_date"]
    v = live_visits(t).where(F.col("staff_id").isNotNull() & F.col("store_id").isNotNull())
    visits = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_visits"))
    orders = kept_forms(t.order_forms).select(*keys).where(
        F.col("staff_id").isNotNull() & F.col("store_id").isNotNull()).distinct().withColumn("bought", F.lit(True))
    out = visits.join(orders, keys, "left")
    return out.select(*keys, "n_visits", F.coalesce("bought", F.lit(False)).alias("bought"))


def _purchase_events(t: Tables) -> DataFrame:
    """Distinct (store, rep, day) events of visits and kept orders, flagged when an order paid.

    A kept form is a purchase unless its paid amount is exactly 0 (a missing amount
    counts as a purchase).
    """
    keys = ["store_id", "staff_id", "work_date"]
    v = live_visits(t).select(*keys, F.lit(False).alias("_buy"))
    o = kept_forms(t.order_forms).select(
        *keys, F.coalesce(F.col("total_money_payment") != 0, F.lit(True)).alias("_buy"))
    ev = v.unionByName(o).where(F.col("store_id").isNotNull())
    return ev.groupBy(*keys).agg(F.max("_buy").alias("purchase"))


def with_last_purchase(events: DataFrame) -> DataFrame:
    """Attach the store's latest purchase date on or before each event's date (any rep)."""
    return last_event_date(events, ["store_id"], "work_date", "purchase", "last_purchase")


def no_purchase_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits and zero-value orders that brought no purchase, with the store's last purchase."""
    t = Tables(spark, root)
    ev = with_last_purchase(_purchase_events(t))
    return ev.where(~F.col("purchase")).select("store_id", "staff_id", "work_date", "last_purchase")


def no_purchase_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Per visit or order key and SKU, the SKUs the store did not buy, with its last purchase.

    Everything is joined per key (tens of thousands of rows per scale unit), and the
    key x SKU rows are produced last, map-side, as the SKUs missing from the key's
    set of bought SKUs; the dense product is never shuffled.
    """
    t = Tables(spark, root)
    keys = ["store_id", "staff_id", "work_date"]
    # the order lines are read once, for the keys, the SKU list and the bought SKUs
    per_sku = build_order_facts(spark, root).groupBy(*keys, "product_id").agg(F.sum("product_qty").alias("_qty"))
    orders = cut_lineage(per_sku.groupBy(*keys).agg(
        F.collect_set("product_id").alias("_listed"),
        F.collect_set(F.when(F.col("_qty") != 0, F.col("product_id"))).alias("_bought")))
    # the SKU list is bounded by the product master (tens of SKUs): one array row
    skus = orders.select(F.explode("_listed").alias("sku")).agg(F.array_sort(F.collect_set("sku")).alias("_skus"))
    visits = live_visits(t).select(*keys, F.lit(None).cast("array<string>").alias("_bought"))
    key_rows = (visits.unionByName(orders.select(*keys, "_bought")).where(F.col("store_id").isNotNull())
                .groupBy(*keys).agg(F.max("_bought").alias("_bought")))
    lp = last_purchase_by_day(_purchase_events(t), key_rows.select("store_id", "work_date"))
    per_key = key_rows.join(lp, (key_rows["store_id"] == lp["_p_store"]) & (key_rows["work_date"] == lp["_p_date"]), "left")
    per_key = per_key.join(F.broadcast(skus), F.lit(True), "inner")
    missing = F.array_except("_skus", F.coalesce("_bought", F.array().cast("array<string>")))
    return per_key.select(*keys, F.explode(missing).alias("product_id"), "last_purchase")


def last_purchase_by_day(events: DataFrame, days: DataFrame) -> DataFrame:
    """Per (store, day) of ``events`` or ``days``: the latest purchase date on or before it."""
    marks = events.select("store_id", "work_date", "purchase").unionByName(
        days.select("store_id", "work_date", F.lit(False).alias("purchase")))
    per_day = marks.groupBy("store_id", "work_date").agg(F.max("purchase").alias("purchase"))
    return (last_event_date(per_day, ["store_id"], "work_date", "purchase", "last_purchase")
            .select(F.col("store_id").alias("_p_store"), F.col("work_date").alias("_p_date"), "last_purchase"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * radius * F.asin(F.sqrt(a))


def route_legs(spark: SparkSession, root: str) -> DataFrame:
    """Per rep and weekday: scheduled stops by latitude, each paired with the next stop."""
    t = Tables(spark, root)
    o = t.outlets.where((F.col("marked_as_deleted") == 0) & F.col("salerep_id").isNotNull()
                        & F.col("visitday_id").isNotNull() & F.col("gps_lat").isNotNull()
                        & F.col("gps_lon").isNotNull() & (F.col("gps_lat") != 0) & (F.col("gps_lon") != 0))
    stops = o.select("salerep_id", F.explode(tokens("visitday_id")).alias("day"), "store_id",
                     "gps_lat", "gps_lon").distinct()
    w = Window.partitionBy("salerep_id", "day").orderBy("gps_lat", "store_id", "gps_lon")
    legs = stops.withColumns({
        "seq": F.row_number().over(w).cast("int"),
        "next_store_id": F.lead("store_id").over(w),
        "next_lat": F.lead("gps_lat").over(w),
        "next_lon": F.lead("gps_lon").over(w),
    })
    return legs.withColumn("km", haversine_km(F.col("gps_lat"), F.col("gps_lon"), F.col("next_lat"), F.col("next_lon"))).select(
        "salerep_id", "day", "seq", "store_id", "gps_lat", "gps_lon", "next_store_id", "next_lat", "next_lon", "km")



def store_visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per store and rep: visit days, average and longest gap in days, and the scheduled gap.

    Gaps are days between consecutive visit days of the same rep at the same store
    (a window per store and rep, whose size is bounded by the calendar). The
    scheduled gap is 7 divided by the number of scheduled weekdays for that pair.
    """
    t = Tables(spark, root)
    days = (live_visits(t).where(F.col("staff_id").isNotNull() & F.col("store_id").isNotNull())
            .select("store_id", "staff_id", "work_date").distinct())
    w = Window.partitionBy("store_id", "staff_id").orderBy("work_date")
    gaps = days.withColumn("_gap", F.datediff("work_date", F.lag("work_date").over(w)))
    per = gaps.groupBy("store_id", "staff_id").agg(
        F.count(F.lit(1)).alias("n_visit_days"), F.avg("_gap").alias("avg_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    plan = (schedule(t.outlets).where(F.col("day").isin("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"))
            .groupBy(F.col("store_id").alias("_sid"), F.col("salerep_id").alias("_rep"))
            .agg(F.count(F.lit(1)).alias("planned_days")))
    out = per.join(plan, (per["store_id"] == plan["_sid"]) & (per["staff_id"] == plan["_rep"]), "left")
    return out.select("store_id", "staff_id", "n_visit_days", "avg_gap_days", "max_gap_days",
                      F.coalesce("planned_days", F.lit(0)).cast("bigint").alias("planned_days"),
                      F.when(F.col("planned_days") > 0, F.lit(7.0) / F.col("planned_days")).alias("planned_gap_days"))


def visit_route_km(spark: SparkSession, root: str) -> DataFrame:
    """Per rep and day: check-ins with coordinates, and the great-circle distance between them in time order."""
    t = Tables(spark, root)
    v = (live_visits(t).where(F.col("staff_id").isNotNull() & F.col("gps_lat").isNotNull() & F.col("gps_lon").isNotNull()
                          & (F.col("gps_lat") != 0) & (F.col("gps_lon") != 0))
         .select("staff_id", "work_date", "starttime", "instance_id", "gps_lat", "gps_lon"))
    w = Window.partitionBy("staff_id", "work_date").orderBy("starttime", "instance_id")
    legs = v.withColumn("_km", haversine_km(F.lag("gps_lat").over(w), F.lag("gps_lon").over(w),
                                            F.col("gps_lat"), F.col("gps_lon")))
    return legs.groupBy("staff_id", "work_date").agg(
        F.count(F.lit(1)).alias("n_checkins"), F.coalesce(F.sum("_km"), F.lit(0.0)).alias("km"))


def visit_gps_distance(spark: SparkSession, root: str, far_km: float = 1.0) -> DataFrame:
    """Per check-in with coordinates: the great-circle distance to its store's recorded position.

    The store position is taken from the store's latest master row with usable
    coordinates (non-null, non-zero). ``far`` flags check-ins more than ``far_km`` away.
    """
    t = Tables(spark, root)
    usable = (F.col("gps_lat").isNotNull() & F.col("gps_lon").isNotNull() & (F.col("gps_lat") != 0)
              & (F.col("gps_lon") != 0))
    pos = (latest_outlets(t.outlets.where(usable), tie="gps_lat", cols=["gps_lat", "gps_lon"])
           .select(F.col("store_id").alias("_sid"), F.col("gps_lat").alias("store_lat"),
                   F.col("gps_lon").alias("store_lon")))
    v = live_visits(t).where(usable & F.col("store_id").isNotNull()).select(
        "instance_id", "staff_id", "store_id", "work_date", "gps_lat", "gps_lon")
    j = v.join(pos, v["store_id"] == pos["_sid"], "inner")
    km = haversine_km(F.col("gps_lat"), F.col("gps_lon"), F.col("store_lat"), F.col("store_lon"))
    return j.select("instance_id", "staff_id", "store_id", "work_date", km.alias("km"), (km > far_km).alias("far"))


def rep_visit_route_vs_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per rep and day: stops and distance of the scheduled route against the check-ins and the way travelled.

    The schedule is summed for each weekday before it is spread over the dates, so a route
    is worked out once and not once a week. Days run from the first check-in to the last.
    """
    t = Tables(spark, root)
    v = live_visits(t).where(F.col("staff_id").isNotNull())
    located = F.coalesce((F.col("gps_lat") != 0) & (F.col("gps_lon") != 0), F.lit(False))
    order = Window.partitionBy("staff_id", "work_date", "located").orderBy("starttime", "instance_id")
    legs = v.withColumn("located", located).withColumn("km", F.when(F.col("located"), haversine_km(
        F.lag("gps_lat").over(order), F.lag("gps_lon").over(order), F.col("gps_lat"), F.col("gps_lon"))))
    travelled = legs.groupBy("staff_id", "work_date").agg(
        F.count("*").alias("visits"), F.count_if("located").alias("located"), F.sum("km").alias("actual_km"))
    routes = route_legs(spark, root).groupBy(F.col("salerep_id").alias("staff_id"), "day").agg(
        F.count("*").alias("planned_stops"), F.sum("km").alias("planned_km"))
    # a row for each date of the calendar
    span = v.agg(F.min("work_date").alias("first"), F.max("work_date").alias("last")).where(F.col("first").isNotNull())
    dates = span.select(F.explode(F.sequence("first", "last")).alias("work_date"))
    dates = F.broadcast(dates.withColumn("day", weekday_abbr("work_date")))
    planned = routes.join(dates, "day").select("staff_id", "work_date", "planned_stops", "planned_km")
    days = align([planned, travelled], ["staff_id", "work_date"]).fillna(0)
    return days.select("staff_id", "work_date", "planned_stops", "planned_km", "visits", "located", "actual_km",
                       (F.col("actual_km") - F.col("planned_km")).alias("diff_km"))


PERIODS = ["month", "quarter", "year"]


def team_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month, quarter and year: how many of each team's stores were visited and bought.

    An order belongs to one store, and a store to one rep and that rep's managers. So each
    store is settled once for each period, and the teams are plain sums of their stores:
    nothing is counted twice at any level, and no distinct count meets the order lines.
    """
    t = Tables(spark, root)
    managers = t.staff_roster.where(F.col("staff_id").isNotNull()).groupBy(F.col("staff_id").alias("_rep")).agg(
        F.min("supasm_id").alias("asm"), F.min("suprsm_id").alias("rsm"), F.min("supsd_id").alias("sd"))
    stores = lookup(active_stores(t.outlets).select("store_id", F.col("salerep_id").alias("rep")), managers, "rep", "_rep", ["store_id"])
    member = lambda level: F.struct(F.lit(level).alias("level"), (F.lit(None).cast("string") if level == "total" else F.col(level)).alias("staff_id"))
    teams = stores.select("store_id", F.explode(F.filter(
        F.array(*[member(level) for level in ("rep", "asm", "rsm", "sd", "total")]),
        lambda team: team["staff_id"].isNotNull() | (team["level"] == "total"))).alias("team")).select("store_id", "team.*")

    successors = store_remap(t.outlets).withColumnRenamed("store_id", "_retired")
    visits = lookup(live_visits(t).where(F.col("staff_id").isNotNull() & F.col("store_id").isNotNull()), successors, "store_id", "_retired", ["instance_id"])
    seen = visits.select(F.coalesce("merged_into", "store_id").alias("store_id"), "work_date", F.lit(None).cast("string").alias("sales_code"))
    events = build_order_facts(spark, root).select("store_id", "work_date", "sales_code").unionByName(seen).distinct()
    by_month = events.groupBy("store_id", month_start("work_date").alias("month")).agg(
        F.max(F.col("sales_code").isNull().cast("int")).alias("visited"), F.count("sales_code").alias("n_orders"))
    grains = F.explode(F.array(*[F.struct(F.lit(p).alias("grain"), F.to_date(F.date_trunc(p, "month")).alias("period")) for p in PERIODS]))
    by_store = cut_lineage(by_month.select("store_id", grains.alias("of"), "visited", "n_orders").groupBy("store_id", "of").agg(
        F.max("visited").alias("visited"), F.sum("n_orders").alias("n_orders")))

    # every team has a row in every period; the periods are those of the calendar
    periods = F.broadcast(by_store.agg(F.collect_set("of").alias("periods")))
    sizes = teams.groupBy("level", "staff_id").agg(F.count("*").alias("n_stores"))
    total_size = stores.agg(F.count("*").alias("n_stores")).select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("staff_id"), "n_stores")
    sizes = sizes.where("level != 'total'").unionByName(total_size)
    sizes = sizes.join(periods).select(F.explode("periods").alias("of"), "level", "staff_id", "n_stores")
    done = by_store.join(teams, "store_id").groupBy("of", "level", "staff_id").agg(
        F.sum("visited").alias("visited"), F.count_if(F.col("n_orders") > 0).alias("buying"), F.sum("n_orders").alias("n_orders"))
    rows = align([sizes, done], ["of", "level", "staff_id"]).fillna(0, ["visited", "buying", "n_orders"])
    return rows.select("of.grain", "of.period", "level", "staff_id", "n_stores", "visited", "buying", "n_orders",
                       exact_percent("buying", "n_stores").alias("coverage"))
