"""The command line: list jobs, run one, or run the live service on Kafka."""

import argparse
import dataclasses
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from shelfrank import jobs
from shelfrank.functions.time import as_utc
from shelfrank.plans.recommend.lists import Inputs
from shelfrank.session import build_session
from shelfrank.settings import DEFAULT_RANKING
from shelfrank.sources.sinks import KafkaSink
from shelfrank.streaming.service import LiveService, start_service

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as `30s`, `10m`, `6h` or `2d`."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration like 30s, 10m, 6h or 2d")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def parse_time(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if no time zone is given."""
    return as_utc(datetime.fromisoformat(text))


def _parse_weights(text: str) -> dict[str, int]:
    return {
        name: int(weight)
        for name, weight in (entry.split(":") for entry in text.split(","))
    }


# Setting parsers, keyed by the type of the setting's default value.
_PARSERS: dict[type, Callable[[str], object]] = {
    int: int,
    float: float,
    datetime: parse_time,
    timedelta: parse_duration,
    tuple: lambda text: tuple(map(int, text.split(","))),
    dict: _parse_weights,
}


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return a job's default settings, with `params` flattened into its ranking parameters."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}
    if "params" in defaults:
        defaults |= dataclasses.asdict(defaults.pop("params"))
    return defaults


def parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` settings into keyword arguments for `job`."""
    defaults = _get_job_defaults(job)
    job_params = inspect.signature(job).parameters
    arguments, ranking_overrides = {}, {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has {list(defaults)}"
            )
        is_optional_int = (
            name in job_params and job_params[name].annotation == int | None
        )
        value = _PARSERS.get(int if is_optional_int else type(defaults[name]), str)(
            text
        )
        (arguments if name in job_params else ranking_overrides)[name] = value
    if ranking_overrides:
        arguments["params"] = dataclasses.replace(DEFAULT_RANKING, **ranking_overrides)
    return arguments


def _list(options: argparse.Namespace) -> None:
    for name in jobs.__all__:
        job = getattr(jobs, name)
        print(
            f"{name} [{', '.join(_get_job_defaults(job))}]\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _run(options: argparse.Namespace) -> None:
    job = getattr(jobs, options.job)
    try:
        arguments = parse_job_arguments(job, options.settings)
    except ValueError as error:
        raise SystemExit(f"shelfrank: {error}") from error
    with build_session(options.job) as spark:
        result = job(spark, options.data_dir, **arguments)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=40)


def _serve(options: argparse.Namespace) -> None:
    kafka_options = dict(setting.split("=", 1) for setting in options.option)
    with build_session("live service") as spark:
        read_options = {
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **kafka_options,
        }
        query = start_service(
            spark,
            Inputs.archives(options.data_dir),
            Inputs.kafka(options.kafka, **read_options),
            KafkaSink(options.kafka, options=kafka_options),
            options.folder,
            every=options.every,
        )
        query.awaitTermination()


def _refresh_signals(options: argparse.Namespace) -> None:
    with build_session("refresh signals") as spark:
        LiveService(spark, options.folder).refresh_signals(options.as_of)


def _backfill(options: argparse.Namespace) -> None:
    kafka_options = dict(setting.split("=", 1) for setting in options.option)
    with build_session("backfill") as spark:
        sink = KafkaSink(options.kafka, options=kafka_options)
        LiveService(spark, options.folder, sink=sink).backfill(options.signals_as_of)


def _add_kafka_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--kafka", required=True, help="bootstrap servers")
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="name=value",
        help="for the connector",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs and their settings").set_defaults(
        action=_list
    )

    run = subparsers.add_parser("run", help="run one job on a folder of tables")
    run.add_argument("job", choices=jobs.__all__, metavar="job")
    run.add_argument("data_dir", help="folder that holds the shop's Parquet tables")
    run.add_argument(
        "settings", nargs="*", metavar="name=value", help="such as as_of=2024-01-20"
    )
    run.add_argument(
        "--output", help="new folder for the result; by default a few rows are shown"
    )
    run.set_defaults(action=_run)

    serve = subparsers.add_parser("serve", help="start or resume the live service")
    serve.add_argument(
        "data_dir", help="folder of the archives to load before the first start"
    )
    serve.add_argument(
        "folder", help="shared folder for the service's tables and checkpoint"
    )
    serve.add_argument(
        "--every", type=parse_duration, help="batch interval; else catch up and stop"
    )
    _add_kafka_options(serve)
    serve.set_defaults(action=_serve)

    backfill = subparsers.add_parser(
        "backfill", help="feed a stopped service its late events"
    )
    backfill.add_argument("folder", help="the service's folder")
    backfill.add_argument(
        "--signals-as-of", type=parse_time, help="also renew the signal tables"
    )
    _add_kafka_options(backfill)
    backfill.set_defaults(action=_backfill)

    refresh = subparsers.add_parser(
        "refresh-signals", help="renew a service's neighbours and trends"
    )
    refresh.add_argument("folder", help="the service's folder")
    refresh.add_argument("as_of", type=parse_time)
    refresh.set_defaults(action=_refresh_signals)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.action(options)
