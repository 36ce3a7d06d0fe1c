"""Score voters by their turnout history."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from rollscore.errors import RunRefused
from rollscore.jobs import JOBS
from rollscore.plans.run_batches import COHORTS, RunOptions
from rollscore.plans.runs import score_run
from rollscore.sources.deliveries import CsvFolder
from rollscore.sources.folders import scratch_scope
from rollscore.sources.published import PublishedTable
from rollscore.sources.warehouse import ROLL
from rollscore.spec import ScoringSpec
from rollscore.streaming.batches import Pace
from rollscore.streaming.intake import watch_intake

log = logging.getLogger(__name__)

# Exit code for a run that fails input validation. Schedulers should not retry it.
REFUSED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollscore").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except RunRefused as error:
        log.error("refused as %s: %s", error.verdict, error)
        return REFUSED
    return 0


def _run_score(arguments: argparse.Namespace) -> None:
    config = arguments.config.read_text(encoding="utf-8")
    spark = _session()
    table = PublishedTable(spark, arguments.output)
    options = RunOptions(arguments.cohort, arguments.impute, arguments.num_valid)
    with scratch_scope(spark):
        score_run(
            CsvFolder(spark, arguments.root), config, arguments.today, table, options
        )
    print(table.folder())


def _run_job(arguments: argparse.Namespace) -> None:
    job, spark = JOBS[arguments.job], _session()
    available = {
        "spec": _build_job_spec(job, arguments),
        "today": arguments.today,
        "output": arguments.output,
        "pace": Pace(interval=arguments.every, keep_versions=arguments.keep_versions),
    }
    options = {
        key: available[key]
        for key in available.keys() & inspect.signature(job).parameters
    }
    with scratch_scope(spark):
        result = job(spark, arguments.warehouse, **options)
        if arguments.output and "output" not in options:
            result = PublishedTable(spark, arguments.output).publish(result)
        result.show(truncate=False)


def _build_job_spec(job: Callable, arguments: argparse.Namespace) -> ScoringSpec:
    """Return the job's default spec with command-line overrides applied."""
    overrides = {
        "today": arguments.today,
        "min_eligible": arguments.min_eligible,
        "parties": arguments.parties and tuple(arguments.parties),
    }
    spec = (job.__kwdefaults__ or {}).get("spec", ROLL)
    return replace(
        spec, **{key: value for key, value in overrides.items() if value is not None}
    )


def _run_watch(arguments: argparse.Namespace) -> None:
    trigger = Pace(interval=arguments.every)
    ledger = watch_intake(
        _session(), arguments.folder, output=arguments.output, pace=trigger
    )
    ledger.show(truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _session() -> SparkSession:
    return (
        SparkSession.builder.appName("rollscore")
        .config("spark.ui.enabled", "false")
        # The JVM does not JIT-compile larger methods, and dozens of elections can generate them.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .getOrCreate()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollscore", description=__doc__)
    commands = parser.add_subparsers(required=True)
    today = {
        "type": date.fromisoformat,
        "help": "the day of the run (default: %(default)s)",
    }
    every = {
        "metavar": "INTERVAL",
        "help": "keep a stream running, such as every '5 minutes'",
    }

    score = commands.add_parser(
        "score", help="check and score the CSV files that a config names"
    )
    score.add_argument("config", type=Path, help="a local JSON file")
    score.add_argument(
        "--root", default="s3a://", help="where buckets lie (default: %(default)s)"
    )
    score.add_argument("--output", required=True, help="the folder of the scored table")
    score.add_argument("--today", default=date.today(), **today)
    score.add_argument(
        "--cohort",
        choices=COHORTS,
        default=RunOptions.cohort,
        help="among whom scores are normalized (default: %(default)s)",
    )
    score.add_argument(
        "--impute", action="store_true", help="add an estimated voting rate"
    )
    score.add_argument(
        "--num-valid",
        type=int,
        default=RunOptions.num_valid,
        help="impute for voters with fewer eligible elections (default: %(default)s)",
    )
    score.set_defaults(command=_run_score)

    run = commands.add_parser("run", help="run a job on a warehouse folder")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those that 'jobs' lists"
    )
    run.add_argument(
        "warehouse", help="the folder with voter_file.parquet and the other tables"
    )
    run.add_argument("--output", help="the folder for the job's tables")
    run.add_argument("--today", default=ROLL.today, **today)
    run.add_argument("--parties", nargs="+", help="the parties to score or report on")
    run.add_argument(
        "--min-eligible", type=int, help="the elections that make a voter established"
    )
    run.add_argument("--every", **every)
    run.add_argument(
        "--keep-versions", type=int, help="how many of a stream's totals to keep"
    )
    run.set_defaults(command=_run_job)

    watch = commands.add_parser(
        "watch", help="load CSV files from a folder as they arrive"
    )
    watch.add_argument("folder")
    watch.add_argument(
        "--output", required=True, help="the folder for tables and checkpoint"
    )
    watch.add_argument("--every", **every)
    watch.set_defaults(command=_run_watch)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
