"""The batch jobs as commands that take input and output paths.

    python -m railtally.jobs ingest --ridership RIDES --feed PAGES --output FOLDER
    python -m railtally.jobs preprocess --ridership RIDES --stops STOPS --output TABLE
    python -m railtally.jobs fit --processed TABLE --output MODEL
    python -m railtally.jobs predict --processed TABLE --model MODEL --output TABLE
    python -m railtally.jobs all --ridership RIDES --feed PAGES --output FOLDER

Inputs are Parquet files or tables that an earlier job wrote. Outputs are versioned tables:
a run replaces them whole when it succeeds, and leaves them as they were when it fails. So
``ingest`` may read the very ridership table that it replaces.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtally import schemas
from railtally.plans import fit as fit_plan, ingest as ingest_plan, predict as predict_plan, preprocess as preprocess_plan
from railtally.session import build_session
from railtally.sources.tables import conform
from railtally.sources.versions import read_table


def ingest(spark: SparkSession, ridership: str, feed: str, output: str) -> DataFrame:
    """Merge the feed into the stored ridership and refresh the stop list: ``ridership`` and ``stops`` in ``output``."""
    pages = conform(read_table(spark, feed), schemas.FEED_PAGES)
    ingest_plan.refresh_stops(spark, pages, output)
    stored = conform(read_table(spark, ridership), schemas.STATION_RIDES)
    return ingest_plan.run_upsert(spark, stored, pages, f"{output}/ridership")


def preprocess(spark: SparkSession, ridership: str, stops: str, output: str) -> DataFrame:
    """Write the daily rides per line, labelled for training and validation."""
    return preprocess_plan.run(spark, read_table(spark, ridership), read_table(spark, stops), output)


def fit(spark: SparkSession, processed: str, output: str) -> DataFrame:
    """Fit the seasonal model to the training rows and save it."""
    return fit_plan.run(spark, read_table(spark, processed), output)


def predict(spark: SparkSession, processed: str, model: str, output: str) -> DataFrame:
    """Write one-step predictions of every line-day, made with the saved model."""
    return predict_plan.run(spark, read_table(spark, processed), read_table(spark, model), output)


def run_all(spark: SparkSession, ridership: str, feed: str, output: str) -> DataFrame:
    """All four jobs in order, each on what the earlier ones wrote into ``output``."""
    ingest(spark, ridership, feed, output)
    preprocess(spark, f"{output}/ridership", f"{output}/stops", f"{output}/processed")
    fit(spark, f"{output}/processed", f"{output}/model")
    return predict(spark, f"{output}/processed", f"{output}/model", f"{output}/predictions")


JOBS = {
    "ingest": (ingest, ["ridership", "feed", "output"]),
    "preprocess": (preprocess, ["ridership", "stops", "output"]),
    "fit": (fit, ["processed", "output"]),
    "predict": (predict, ["processed", "model", "output"]),
    "all": (run_all, ["ridership", "feed", "output"]),
}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="railtally.jobs", description="Run one of the batch jobs.")
    commands = parser.add_subparsers(dest="job", required=True)
    for name, (job, paths) in JOBS.items():
        command = commands.add_parser(name, help=job.__doc__)
        for path in paths:
            command.add_argument(f"--{path}", required=True)
    chosen = vars(parser.parse_args(arguments))
    job, _ = JOBS[chosen.pop("job")]
    job(build_session(app_name="railtally-jobs"), **chosen)


if __name__ == "__main__":
    main()
