"""Command-line interface for scoring a batch or running any job by name."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillwatch.models.production import ScoringRun
from tillwatch.plans import (
    evaluation,
    exploration,
    features,
    history,
    ingestion,
    monitoring,
    preparation,
    scoring,
    streams,
    training,
)
from tillwatch.session import start_session

JOB_MODULES = (
    ingestion,
    exploration,
    preparation,
    features,
    scoring,
    history,
    training,
    evaluation,
    monitoring,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _job_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Fraud scoring for card payments, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    run = subparsers.add_parser(
        "run", help="run a job on a folder of input tables and show its first rows"
    )
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("data_dir", help="folder with the input tables, as Parquet or CSV")
    run.add_argument(
        "options",
        nargs="*",
        type=_job_option,
        metavar="NAME=VALUE",
        help="further arguments of the job",
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write all rows of the result to this new Parquet folder instead",
    )

    score = subparsers.add_parser(
        "score",
        help="score a batch with a saved model",
        argument_default=argparse.SUPPRESS,
    )
    for name in ("batch", "history", "customers", "terminals"):
        score.add_argument(f"--{name}", required=True, help="CSV or Parquet")
    score.add_argument(
        "--catalog", required=True, help="the feature catalog as CSV, Parquet or JSON"
    )
    score.add_argument("--model", required=True, help="folder of the saved model")
    score.add_argument(
        "--output",
        required=True,
        help="folder that keeps the predictions and metadata of all runs",
    )
    score.add_argument(
        "--fill-values", help="stored fill values to use instead of the batch's own"
    )
    score.add_argument(
        "--baselines", help="folder with the stored baselines of the history"
    )
    score.add_argument(
        "--threshold", type=float, help="lowest score that counts as fraud"
    )
    score.add_argument("--version", help="model version to record")
    score.add_argument(
        "--stamp",
        help="yyyyMMdd_HHmm of a run to repeat; the current minute by default",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "score":
        run = ScoringRun(
            **{name: value for name, value in vars(args).items() if name != "command"}
        )
        print(
            f"Run {run.stamp} stored {run.execute(start_session()).count()} predictions under {run.output}"
        )
    else:
        job = jobs()[args.job]
        options = dict(args.options)
        accepted = list(inspect.signature(job).parameters)[2:]
        if unknown := sorted(set(options) - set(accepted)):
            parser.error(
                f"{args.job} has no option {', '.join(unknown)}; it has: {', '.join(accepted) or 'none'}"
            )
        result = job(start_session(), args.data_dir, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=False)
