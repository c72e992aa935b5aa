"""Named datasets: each function takes a session and a folder of stored tables.

These are the entry points a scheduler calls: each reads the tables it needs
from ``data_dir`` (``station_rides``, ``stops``, ``feed_pages`` as Parquet),
applies the library's operators with their default parameters, and returns a
lazy DataFrame. Jobs that write output do so under a fresh run folder in the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.config import CUTOFF_DATE, REQUIRED_RIDERSHIP_COLUMNS, SPLIT_DATE
from railtally.functions.checks import column_presence
from railtally.functions.dates import parse_date
from railtally.functions.seasonal import fourier_terms
from railtally.operators import allocation, audit, panel, service_history, splits, station_days, stops as stop_ops
from railtally import jobs, schemas
from railtally.operators import feed_history
from railtally.operators import fitting, forecast
from railtally.plans import backtest, fit, ingest, model_choice, predict, preprocess
from railtally.session import run_folder
from railtally.sources import csv_files, feed
from railtally.streaming import feed_merge
from railtally.sources.tables import read_feed_pages, read_raw, read_station_rides, read_stops, table_path


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_ops.clean_stops(read_stops(spark, data_dir))


# --- stop list and bridge -------------------------------------------------

def clean_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop list with line-named flags, false for null flags, and name repairs."""
    return _clean(spark, data_dir)


def station_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, which lines serve it."""
    return stop_ops.station_flags(_clean(spark, data_dir))


def station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name pair per station."""
    return stop_ops.station_names(_clean(spark, data_dir))


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-line bridge with each station's number of lines."""
    return stop_ops.station_lines(_clean(spark, data_dir))


def station_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines running per station on weekdays and on other days."""
    return stop_ops.station_line_counts(_clean(spark, data_dir))


# --- ridership checks and allocation ---------------------------------------

def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the allocation's required columns the ridership table has."""
    raw = read_raw(spark, data_dir, "station_rides")
    rows = column_presence(raw, REQUIRED_RIDERSHIP_COLUMNS)
    return spark.createDataFrame(rows, "column string, present boolean")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text of the ridership table with its parsed day."""
    texts = (read_station_rides(spark, data_dir).select(F.col("date").alias("date_text"))
             .where(F.col("date_text").isNotNull()).distinct())
    return texts.select("date_text", parse_date(F.col("date_text")).alias("date"))


def express_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership stations served by the purple express."""
    return allocation.express_stations(read_station_rides(spark, data_dir), _clean(spark, data_dir))


def station_line_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-day repeated once per running line, with the sharing count."""
    return allocation.station_line_days(read_station_rides(spark, data_dir), _clean(spark, data_dir))


def station_line_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-day-line row with its even share of rides."""
    return allocation.station_line_shares(read_station_rides(spark, data_dir), _clean(spark, data_dir))


def line_daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rides per line (the flagship allocation)."""
    return allocation.line_daily_ridership(read_station_rides(spark, data_dir), _clean(spark, data_dir))


def _line_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.line_daily_ridership(read_station_rides(spark, data_dir), _clean(spark, data_dir))


def _processed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.processed_rows(read_raw(spark, data_dir, "station_rides"),
                                     read_raw(spark, data_dir, "stops"))


def line_share_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and month, the share of its rides that stations with several lines gave."""
    return allocation.line_share_changes(read_station_rides(spark, data_dir), _clean(spark, data_dir))


def station_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which day until which day each line served each station."""
    return service_history.station_line_history(read_raw(spark, data_dir, "stop_history"))


def dated_line_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rides per line from the merged ridership, split over the lines of each very day."""
    return service_history.dated_line_ridership(
        ridership_upsert(spark, data_dir), read_raw(spark, data_dir, "stop_history"))


# --- splits and the preprocess job -----------------------------------------

def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line-day labelled train or validation by the split day."""
    return splits.label_split(_line_days(spark, data_dir))


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocess job into a fresh run folder and return the written table."""
    out = run_folder(spark, "processed")
    return preprocess.run(spark, read_raw(spark, data_dir, "station_rides"),
                          read_raw(spark, data_dir, "stops"), out)


def training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed rows the fit job trains on."""
    return splits.training_window(_processed_rows(spark, data_dir))


def series_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines' daily rides from 2017 through 2019, ordered for charts."""
    return splits.series_slice(_line_days(spark, data_dir))


# --- audits ------------------------------------------------------------------

def allocation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, input rides against allocated and lost rides."""
    return audit.allocation_audit(read_station_rides(spark, data_dir), _clean(spark, data_dir))


def lost_rides_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose rides reach no line, by reason."""
    return audit.lost_rides_by_station(read_station_rides(spark, data_dir), _clean(spark, data_dir))


def lost_rides_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and reason, the rows, rides and stations whose rides reach no line."""
    return audit.lost_rides_by_month(read_station_rides(spark, data_dir), _clean(spark, data_dir))


def station_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's total rides per day."""
    return audit.station_daily_totals(read_station_rides(spark, data_dir))


def daytype_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose rows disagree on the day type."""
    return audit.daytype_conflicts(read_station_rides(spark, data_dir))


def duplicate_ride_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated ridership rows with their copy counts."""
    return audit.duplicate_ride_rows(read_station_rides(spark, data_dir))


# --- panels ------------------------------------------------------------------

def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's processed rides on a gap-free daily calendar."""
    return panel.daily_panel(_processed_rows(spark, data_dir))


def packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's gap-filled series as one array row."""
    return panel.pack_series(daily_panel(spark, data_dir), "line")


def station_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily totals on a gap-free calendar."""
    return panel.station_daily_panel(station_daily_totals(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, gaps and split sizes of each line series."""
    return panel.series_coverage(daily_panel(spark, data_dir))


def seasonal_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and yearly Fourier terms for every calendar day of the line panels."""
    days = daily_panel(spark, data_dir).select("date").distinct()
    return days.select("date", *fourier_terms(F.col("date")))


# --- the paged feed ----------------------------------------------------------

def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of every ridership fetch, repeated headers dropped."""
    return feed.paged_scan(read_feed_pages(spark, data_dir))


def paged_scan_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quick look: at most 10 data rows of the newest ridership fetch."""
    return feed.paged_scan_limit(read_feed_pages(spark, data_dir), n=10)


def fetch_ridership_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 100 rows of the newest ridership fetch as named text columns."""
    return feed.ridership_limit(read_feed_pages(spark, data_dir), n=100)


def fetch_stops_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 100 rows of the newest stop-list fetch as named text columns."""
    return feed.stops_limit(read_feed_pages(spark, data_dir), n=100)


def tabulate_ridership_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership feed rows as named text columns."""
    t = feed.tabulate_ridership(read_feed_pages(spark, data_dir))
    return t.select(*feed.POSITION, *feed.RIDERSHIP_COLUMNS)


def tabulate_stops_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-list feed rows as seventeen named text columns."""
    t = feed.tabulate_stops(read_feed_pages(spark, data_dir))
    return t.select(*feed.POSITION, *feed.STOP_COLUMNS)


def fetch_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ridership feed rows, typed."""
    return feed.fetch_ridership(read_feed_pages(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership feed rows failing validation, with the first failed check."""
    return feed.feed_quarantine(read_feed_pages(spark, data_dir))


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fetch row accounting for ingest monitoring."""
    return feed.fetch_summary(read_feed_pages(spark, data_dir))


def feed_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose count changed between fetches."""
    return feed_history.feed_restatements(feed.fetch_ridership(read_feed_pages(spark, data_dir)))


def late_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days first reported more than a week after the day."""
    return feed_history.late_station_days(feed.fetch_ridership(read_feed_pages(spark, data_dir)))


def stops_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stop table by the newest stop-list fetch, in a fresh run folder; return it."""
    return ingest.refresh_stops(spark, read_feed_pages(spark, data_dir), run_folder(spark, "stops"))


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into a fresh run folder; return its ridership rows."""
    return ingest.run(spark, read_feed_pages(spark, data_dir), run_folder(spark, "ingest"))


def ridership_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed fetch by fetch, keep the three newest versions and report what each holds."""
    return ingest.run_by_fetch(spark, read_feed_pages(spark, data_dir), run_folder(spark, "ridership_versions"))


def ridership_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's current station-days into the stored ridership table."""
    return ingest.run_upsert(spark, read_station_rides(spark, data_dir),
                             read_feed_pages(spark, data_dir), run_folder(spark, "ridership"))


def ridership_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's rides since 2020 per month and day type, against the same month of 2019."""
    return station_days.ridership_recovery(ridership_upsert(spark, data_dir))


def unusual_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with less than half or more than twice the rides typical of the days before."""
    return station_days.unusual_station_days(ridership_upsert(spark, data_dir))


def raw_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw ridership table as CSV with a row-number column and read it back."""
    path = run_folder(spark, "raw_csv")
    csv_files.write_raw_csv(read_station_rides(spark, data_dir), path)
    return csv_files.read_raw_csv(spark, path, schemas.STATION_RIDES)


# --- series models -----------------------------------------------------------

# Candidate grid of the pooled local-level likelihood.
LEVEL_GRID = [{"rho": rho, "q": q, "h": h}
              for rho in (0.9, 0.98) for q in (0.01, 0.1) for h in (0.1, 1.0)]


def _line_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.line_points(_processed_rows(spark, data_dir))


def level_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step predictions of every line under the decaying local-level filter."""
    return forecast.score_series(_line_packed(spark, data_dir), "line", "level",
                                 {"rho": 0.98, "q": 0.05, "h": 0.2})


def trend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step predictions of every line under the local linear trend filter."""
    return forecast.score_series(_line_packed(spark, data_dir), "line", "trend",
                                 {"q_level": 0.05, "q_slope": 0.001, "h": 0.2})


def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step predictions with intervals under the full seasonal model's defaults."""
    scored = forecast.score_series(_line_packed(spark, data_dir), "line", "seasonal",
                                   fit.SEASONAL_START)
    return forecast.with_intervals(scored)


def station_level_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step local-level predictions of every station's daily totals."""
    packed = panel.pack_points(station_daily_totals(spark, data_dir), "station_id")
    return forecast.score_series(packed, "station_id", "level",
                                 {"rho": 0.98, "q": 0.05, "h": 0.2})


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-filter predictions with 95% intervals and whether the actual falls inside."""
    return forecast.prediction_intervals(level_predictions(spark, data_dir))


def level_validation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the level filter's one-step error on the validation period."""
    return forecast.validation_error(level_predictions(spark, data_dir))


def pooled_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled local-level loss over all lines' training window, per candidate."""
    packed = panel.line_points(training_window(spark, data_dir))
    losses = forecast.pooled_losses(packed, "line", "level", LEVEL_GRID)
    grid = spark.createDataFrame(
        [(i, c["rho"], c["q"], c["h"]) for i, c in enumerate(LEVEL_GRID)],
        "candidate int, rho double, q double, h double")
    return grid.join(losses, "candidate", "left").select(
        "rho", "q", "h", F.coalesce("loss", F.lit(0.0)).alias("loss"), F.coalesce("n_obs", F.lit(0)).alias("n_obs"))


def _fitted(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame, DataFrame]:
    root = run_folder(spark, "models")
    processed = preprocess.run(spark, read_raw(spark, data_dir, "station_rides"),
                               read_raw(spark, data_dir, "stops"), f"{root}/processed")
    model = fit.run(spark, processed, f"{root}/model")
    return root, processed, model


def fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess, fit the pooled seasonal model and return the saved model table."""
    return _fitted(spark, data_dir)[2]


def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess, fit, then reload the model and write one-step predictions."""
    root, processed, _ = _fitted(spark, data_dir)
    model = fit.load_model(spark, f"{root}/model")
    return predict.run(spark, processed, model, f"{root}/predictions")


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, preprocess, fit and predict in a fresh run folder; return the written predictions."""
    written = jobs.run_all(spark, table_path(data_dir, "station_rides"), table_path(data_dir, "feed_pages"),
                           run_folder(spark, "jobs"))
    return written.select("line", "date", "actual", "pred_mean", "lower", "upper")


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts up to four weeks ahead from the first day of each month of 2019, beside a naive one."""
    _, processed, model = _fitted(spark, data_dir)
    return backtest.rolling_backtest(processed, model)


def validation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the saved model's one-step error on the validation period."""
    return forecast.validation_error(predict_job(spark, data_dir))


def future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four weeks of forecasts past each line's last day, from the saved model."""
    root, _, _ = _fitted(spark, data_dir)
    return predict.future(temporal_split(spark, data_dir), fit.load_model(spark, f"{root}/model"))


def model_choice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the year after the split by four kinds of series model, the best of them marked."""
    root = run_folder(spark, "model_choice")
    processed = preprocess.run(spark, read_raw(spark, data_dir, "station_rides"),
                               read_raw(spark, data_dir, "stops"), f"{root}/processed")
    return model_choice.run(spark, processed, f"{root}/models")


def _year_before_split(totals: DataFrame) -> DataFrame:
    return totals.where((F.col("date") >= F.add_months(F.lit(SPLIT_DATE), -12)) & (F.col("date") < F.lit(SPLIT_DATE)))


def stations_training_days(totals: DataFrame) -> DataFrame:
    """Each station's days in the year before the split; all its days if it has none there."""
    inside = _year_before_split(totals)
    return inside.unionByName(totals.join(inside.select("station_id").distinct(), "station_id", "left_anti"))


def _station_fits(spark: SparkSession, days: DataFrame) -> DataFrame:
    fitted = fitting.fit_each_series(panel.pack_points(days, "station_id"), "station_id", fit.SEASONAL_START)
    out = run_folder(spark, "station_models")
    fitted.write.parquet(out)
    return spark.read.parquet(out)


def station_series_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the seasonal model to each station's training year; save one row per station."""
    return _station_fits(spark, stations_training_days(station_daily_totals(spark, data_dir)))


def station_validation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out one-step error of each station's own fitted seasonal model.

    Each station is scored over its whole history with the parameters and
    standardization fitted on the year before the split day, and measured on the
    days from then up to the cutoff, the same year as the line model's validation
    accuracy. A station without days in the training year gets the medians of the others'.
    """
    totals = station_daily_totals(spark, data_dir)
    names = ["mean", "sd", *fit.SEASONAL_START]
    fitted = _station_fits(spark, _year_before_split(totals)).select("station_id", *names)
    typical = fitted.agg(*[F.median(name).alias(name) for name in names]).first()
    packed = panel.pack_points(totals, "station_id").join(fitted, "station_id", "left")
    packed = packed.withColumns({name: F.coalesce(name, F.lit(typical[name])) for name in names})
    scored = forecast.score_series(packed, "station_id", "seasonal", params=fit.SEASONAL_START)
    held_out = scored.where(F.col("date") < F.lit(CUTOFF_DATE))
    return forecast.validation_error(held_out, key="station_id")


# --- keeping tables current ----------------------------------------------------

def incremental_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed line-days from the stored rides, refreshed after merging the feed."""
    return feed_merge.incremental_refresh(
        spark, read_station_rides(spark, data_dir), _clean(spark, data_dir),
        read_feed_pages(spark, data_dir), run_folder(spark, "incremental"))
