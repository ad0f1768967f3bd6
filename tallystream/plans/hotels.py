"""Boards and reports per hotel: movers of the day, bookings made and missed, rates, forecasts, and counts over all feeds."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallystream.functions.thrift_json import decoded_columns
from tallystream.functions.time import event_millis
from tallystream.operators import counts
from tallystream.operators.forecast import next_day_by_hour
from tallystream.operators.related import most_shared
from tallystream.plans.common import good_signals
from tallystream.plans.thrift import ID_COLUMNS, SIGNAL_FIELDS, classified
from tallystream.session import ensure_checkpoint_dir
from tallystream.sources.tables import read_table

DAY_SECONDS = 86_400


def trending_hotels(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The hotels whose signals rose most from one UTC day to the next, ranked per day."""
    good = good_signals(spark, tables_dir).select("kafka_ts", "hotel")
    daily = counts.per_batch_counts(good, DAY_SECONDS, out="day_start_ms")
    by_hotel = Window.partitionBy("hotel").orderBy("day_start_ms").rangeBetween(-DAY_SECONDS * 1000, -DAY_SECONDS * 1000)
    rises = daily.withColumn("prev_cnt", F.coalesce(F.sum("cnt").over(by_hotel), F.lit(0))).withColumn("rise", F.col("cnt") - F.col("prev_cnt"))
    best = Window.partitionBy("day_start_ms").orderBy(F.desc("rise"), F.desc("cnt"), "hotel")
    board = rises.where("rise >= 1").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    # The first day has nothing before it. The board has at most ``top`` rows a day, so one task can find that day.
    first = F.min("day_start_ms").over(Window.partitionBy())
    return board.withColumn("_first", first).where("day_start_ms > _first").select("day_start_ms", "rank", "hotel", "cnt", "prev_cnt", "rise")


def _guest_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hotel, guid, step, t): what known guests did at a known time; step is the event type in lower case."""
    step = F.translate("event_type", ascii_uppercase, ascii_lowercase).alias("step")
    return good_signals(spark, tables_dir).select("hotel", "guid", step, event_millis("time_ms").alias("t")).where("guid is not null and t is not null")


def hotel_booking_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guests per hotel that viewed it, then clicked a rate, then booked, in the order of event times.

    Each step is one aggregation per hotel and guest, joined with the earliest
    time at which the guest had done the step before.
    """
    ensure_checkpoint_dir(spark)
    signals = _guest_steps(spark, tables_dir).where("step in ('hotel_view', 'rate_click', 'booking')")
    done = signals.distinct().checkpoint(eager=True)

    def since(step: str, before: DataFrame | None = None) -> DataFrame:
        rows = done.where(F.col("step") == step)
        if before is not None:
            rows = rows.join(before, ["hotel", "guid"]).where("t >= since")
        return rows.groupBy("hotel", "guid").agg(F.min("t").alias("since"))

    viewed = since("hotel_view")
    clicked = since("rate_click", viewed)
    booked = since("booking", clicked)
    steps = [guests.select("hotel", F.lit(name).alias("step")) for name, guests in (("viewed", viewed), ("clicked", clicked), ("booked", booked))]
    reached = steps[0].unionAll(steps[1]).unionAll(steps[2])
    return reached.groupBy("hotel").agg(*[F.count_if(F.col("step") == s).alias(f"n_{s}") for s in ("viewed", "clicked", "booked")])


def related_hotels(spark: SparkSession, tables_dir: str, top: int = 5, least: int = 2) -> DataFrame:
    """For each hotel the other hotels that share the most guests with it, for "guests also looked at" suggestions."""
    shared = most_shared(good_signals(spark, tables_dir), "hotel", "guid", top, least)
    return shared.withColumnsRenamed({"related": "related_hotel", "n": "n_guests"})


def hotel_counts_across_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals per hotel id and UTC day in the JSON and the Thrift feed together.

    JSON signals carry names only; the Thrift feed tells which id a name has
    (the smallest, if several). Names without an id count under a null id.
    Names are matched after counting, so a busy hotel joins as one row a day.
    """
    thrift = classified(spark, tables_dir).where("reason is null").select("kafka_ts", *decoded_columns(SIGNAL_FIELDS)[1:3])
    directory = thrift.where("hotel_id is not null and hotel_name is not null").groupBy(F.col("hotel_name").alias("hotel")).agg(F.min("hotel_id").alias("hotel_id"))
    by_name = counts.per_batch_counts(good_signals(spark, tables_dir).select("kafka_ts", "hotel"), DAY_SECONDS, out="day_start_ms")
    by_id = counts.per_batch_counts(thrift, DAY_SECONDS, key="hotel_id", out="day_start_ms")
    none = F.lit(0).cast("long")
    both = by_name.join(directory, "hotel", "left").select("day_start_ms", "hotel_id", F.col("cnt").alias("n_json"), none.alias("n_thrift"))
    both = both.unionAll(by_id.select("day_start_ms", "hotel_id", none, "cnt"))
    return both.groupBy("day_start_ms", "hotel_id").agg(F.sum("n_json").alias("n_json"), F.sum("n_thrift").alias("n_thrift"))


def unbooked_rate_clicks(spark: SparkSession, tables_dir: str, wait_hours: int = 24) -> DataFrame:
    """Clicks on a rate whose guest booked no hotel within ``wait_hours``, for reminders.

    Clicks that are younger than that at the end of the data are still open and
    left out. Time is cut into cells as long as the wait. A booking in time is
    then either in the click's own cell and not before it, or in the next cell
    and early enough, so the first and last booking of each guest and cell decide,
    and no guest's history has to be put in order.
    """
    ensure_checkpoint_dir(spark)
    wait = wait_hours * 3_600_000
    done = _guest_steps(spark, tables_dir).distinct().checkpoint(eager=True)
    latest = done.agg(F.max("t")).first()[0]
    cell = F.floor(F.col("t") / wait)
    booked = done.where("step = 'booking'").groupBy("guid", cell.alias("cell")).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    none = F.lit(None).cast("long")
    near = booked.select("guid", "cell", "last", none.alias("next")).unionAll(booked.select("guid", F.col("cell") - 1, none, "first"))
    near = near.groupBy("guid", "cell").agg(F.max("last").alias("last"), F.min("next").alias("next"))
    clicks = done.where((F.col("step") == "rate_click") & (F.col("t") + wait <= F.lit(latest))).withColumn("cell", cell)
    in_time = F.coalesce(F.col("last") >= F.col("t"), F.lit(False)) | F.coalesce(F.col("next") < F.col("t") + wait, F.lit(False))
    return clicks.join(near, ["guid", "cell"], "left").where(~in_time).select("guid", "hotel", F.col("t").alias("click_ms"))


def hotel_rate_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, median and latest nightly rate that guests were shown per hotel and check-in date.

    A redelivered message counts once. Equal rates are counted before they are
    put in order, so the window that finds the median sees one row per distinct rate.
    """
    columns = decoded_columns(SIGNAL_FIELDS)
    good = classified(spark, tables_dir).where("reason is null").select(*ID_COLUMNS, columns[1], columns[6], columns[9])
    shown = good.select(*ID_COLUMNS, "hotel_id", F.col("stay.check_in").alias("check_in"), F.col("nightly_rate").alias("rate"))
    finite = ~F.isnan("rate") & (F.abs("rate") < float("inf"))
    shown = shown.where(finite & F.col("hotel_id").isNotNull() & F.col("check_in").isNotNull()).dropDuplicates(ID_COLUMNS[:3])
    rates = shown.groupBy("hotel_id", "check_in", "rate").agg(F.count("*").alias("n"), F.max("kafka_ts").alias("seen"))
    group = Window.partitionBy("hotel_id", "check_in")
    placed = rates.withColumns({"upto": F.sum("n").over(group.orderBy("rate")), "all": F.sum("n").over(group)})
    # The middle one or two of n rates in order are those from half a rate before the middle to half a rate after it.
    middle = (2 * F.col("upto") >= F.col("all")) & (2 * (F.col("upto") - F.col("n")) <= F.col("all"))
    low, high = F.min(F.when(middle, F.col("rate"))), F.max(F.when(middle, F.col("rate")))
    median = F.when(low == high, low).otherwise(low / 2 + high / 2)
    return placed.groupBy("hotel_id", "check_in").agg(
        F.sum("n").alias("n_rates"), F.min("rate").alias("min_rate"), median.alias("median_rate"), F.max_by("rate", F.struct("seen", "rate")).alias("latest_rate")
    )


def hotel_hour_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each hotel's signals for every hour of the last day in the hourly counts, beside what came.

    The forecast sees the days before only, as it would on the evening before.
    """
    hour_ms = (F.floor(F.unix_seconds("hour_start") / 3600) * 3_600_000).alias("hour_start_ms")
    hours = read_table(spark, tables_dir, "hotel_hours").select("hotel_key", hour_ms, "cnt")
    last = hours.agg(F.max("hour_start_ms")).first()[0]
    day = (last or 0) // 86_400_000 * 86_400_000
    came = hours.where(F.col("hour_start_ms") >= day)
    forecast = next_day_by_hour(hours, "hotel_key", day)
    return forecast.join(came, ["hotel_key", "hour_start_ms"], "left").select("hotel_key", "hour_start_ms", F.coalesce("cnt", F.lit(0).cast("long")).alias("cnt"), "forecast")
