"""CLI entry point: ``python -m backhaul JOB DATA_DIR --out OUT_DIR``. Run without arguments to list the jobs."""

import argparse
import inspect
import json
from collections.abc import Sequence

from backhaul.catalog import discover_jobs
from backhaul.runtime import build_session
from backhaul.sources.store import Store


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    return name, json.loads(value)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its ``result`` table alongside its other outputs and show the first rows."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="backhaul",
        description="Order-history analytics and return-risk models on Spark.",
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=sorted(jobs),
        metavar="JOB",
        help="leave out to list all jobs",
    )
    parser.add_argument(
        "data_dir", nargs="?", metavar="DATA_DIR", help="folder with the input tables"
    )
    parser.add_argument(
        "--out", help="output folder (default: a new one inside spark.checkpoint.dir)"
    )
    parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as seed=7",
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in sorted(jobs.items()):
            summary = inspect.getdoc(job).split("\n\n")[0]
            print(f"{name}: {' '.join(summary.split())}")
        return
    if args.data_dir is None:
        parser.error("DATA_DIR is required to run a job")
    job, options = jobs[args.job], dict(args.set)
    parameters = inspect.signature(job).parameters
    if unknown_options := sorted(set(options) - set(parameters)):
        parser.error(f"{args.job} has no setting {', '.join(unknown_options)}")

    spark = build_session(f"backhaul {args.job}")
    store = Store(spark, args.out)
    if "out_dir" in parameters:
        options["out_dir"] = store.root
    store.write("result", job(spark, args.data_dir, **options)).show(truncate=40)
    print(f"Outputs are in {store.root}")


if __name__ == "__main__":
    main()
