"""The command line: merge a study, retract samples, ingest requests, or run a job on the tables."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from studyloom.catalog import get_jobs
from studyloom.plans.publishing import StudyRejectedError, merge_folders
from studyloom.plans.retractions import retract_from_studies
from studyloom.session import build_session
from studyloom.sources.folders import REQUEST_SCHEMA, read_requests
from studyloom.sources.vocabularies import with_vocabularies

_OPTION_PARSERS: dict[Any, Callable[[str], Any]] = {
    bool: {"true": True, "false": False}.__getitem__,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    str: str,
    Sequence[str]: lambda text: text.split(","),
}


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    files = merge_folders(
        spark,
        args.study_id,
        args.projects,
        args.out,
        sheets=args.sheets,
        title=args.title,
        description=args.description,
        taxonomy=args.taxonomy,
        dictionary=args.dictionary,
        dedup_mutations=args.dedup_mutations,
        strict=args.strict,
        annotation_columns=args.annotation_columns,
    )
    files.select("file_name", "n_lines", "size_bytes").orderBy("file_name").show(
        30, False
    )


def _retract(spark: SparkSession, args: argparse.Namespace) -> None:
    sample_ids = spark.read.text(args.samples).toDF("sample_id")
    removed = retract_from_studies(
        spark, args.studies, sample_ids, taxonomy=args.taxonomy
    )
    removed.orderBy("study_id", "file_name").show(30, False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = spark.read.schema(REQUEST_SCHEMA).json(args.requests, mode="FAILFAST")
    tables, locations = read_requests(requests)
    with_vocabularies(tables, args.taxonomy, args.dictionary).save(args.data)
    locations.write.parquet(f"{args.data}/source_locations.parquet")


def parse_job_options(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, Any]:
    """Parse `name=value` settings into keyword arguments using the job's type annotations."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} takes only: {', '.join(parameters) or 'no options'}"
            )
        annotation = parameters[name].annotation
        option_type = next(
            (t for t in (annotation, *get_args(annotation)) if t in _OPTION_PARSERS),
            None,
        )
        if option_type is None:
            raise ValueError(f"{name} can be given only from Python")
        try:
            options[name] = _OPTION_PARSERS[option_type](raw_value)
        except (KeyError, ValueError):
            raise ValueError(
                f"{name} must be a {option_type.__name__}, not {raw_value!r}"
            ) from None
    for name, parameter in parameters.items():
        if parameter.default is parameter.empty and name not in options:
            raise ValueError(f"{job.__name__} needs {name}=...")
    return options


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = get_jobs()[args.job](spark, args.data, **args.options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studyloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    taxonomy_parser = argparse.ArgumentParser(add_help=False)
    taxonomy_group = taxonomy_parser.add_mutually_exclusive_group(required=True)
    taxonomy_group.add_argument(
        "--taxonomy", help="tumour types, as a JSON array or Parquet"
    )
    taxonomy_group.add_argument(
        "--no-taxonomy", action="store_true", help="call the cancer type mixed"
    )
    vocab_parser = argparse.ArgumentParser(add_help=False, parents=[taxonomy_parser])
    vocab_parser.add_argument(
        "--dictionary", help="agreed attributes, as a JSON array or Parquet"
    )

    merge = commands.add_parser(
        "merge", parents=[vocab_parser], help="merge folders into a study"
    )
    merge.add_argument("--study-id", required=True)
    merge.add_argument(
        "--projects", nargs="+", required=True, help="folders; earlier ones win"
    )
    merge.add_argument(
        "--sheets", nargs="*", default=[], help="supplemental clinical sheets"
    )
    merge.add_argument(
        "--out", required=True, help="the study is written to OUT/STUDY_ID"
    )
    merge.add_argument("--title")
    merge.add_argument("--description")
    merge.add_argument(
        "--dedup-mutations", action="store_true", help="drop repeated mutations"
    )
    merge.add_argument(
        "--strict", action="store_true", help="reject conflicts and mixed builds"
    )
    merge.add_argument(
        "--annotation-columns", nargs="*", default=[], help="to drop from matrices"
    )
    merge.set_defaults(action=_merge)

    retract = commands.add_parser(
        "retract", parents=[taxonomy_parser], help="remove published samples"
    )
    retract.add_argument(
        "--studies", required=True, help="the folder that holds the study folders"
    )
    retract.add_argument(
        "--samples", required=True, help="a text file with one sample id per line"
    )
    retract.set_defaults(action=_retract)

    ingest = commands.add_parser(
        "ingest", parents=[vocab_parser], help="read folders into tables"
    )
    ingest.add_argument(
        "--requests", required=True, help=f"JSON lines of: {REQUEST_SCHEMA}"
    )
    ingest.add_argument("--data", required=True, help="the folder of tables to create")
    ingest.set_defaults(action=_ingest)

    run = commands.add_parser("run", help="run a job on a folder of tables")
    run.add_argument("job", choices=get_jobs(), metavar="JOB")
    run.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="such as out=/studies"
    )
    run.add_argument("--data", required=True)
    run.add_argument(
        "--result", help="write the job's result here as Parquet; else show its top"
    )
    run.set_defaults(action=_run)

    commands.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the study is rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in get_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "run":
        try:
            args.options = parse_job_options(get_jobs()[args.job], args.settings)
        except ValueError as error:
            parser.error(str(error))
    try:
        args.action(build_session(), args)
    except StudyRejectedError as rejection:
        print(rejection, file=sys.stderr)
        return 1
    return 0
