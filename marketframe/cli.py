"""Command-line interface. See ``python -m marketframe --help``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketframe import plans, quick
from marketframe.models.settings import Recurrent
from marketframe.runs.automl import AutomlConfig, automl_run, scoring_run
from marketframe.runs.inputs import MarketData
from marketframe.runs.sequence import SequenceConfig, sequence_run
from marketframe.session import build_session
from marketframe.sources.database import Database, publish_tables
from marketframe.sources.landed import Excerpt
from marketframe.sources.store import Store
from marketframe.tables import automl, sequence

RESULT_TABLES = {"seq": sequence.TABLES, "auto": automl.TABLES}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marketframe").setLevel(logging.INFO)
    options.command(options)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs in ``marketframe.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and function.__annotations__.get("return") is DataFrame:
                jobs[name] = function
    return jobs


def apply_overrides(defaults, overrides: dict):
    """Return a copy of a config dataclass with JSON overrides applied recursively."""
    return replace(defaults, **_parse_overrides(vars(defaults), overrides))


def _parse_overrides(defaults: dict, overrides: dict) -> dict:
    """Validate JSON override keys and convert each value to match its default's type."""
    parsed = {}
    for name, value in overrides.items():
        if name not in defaults:
            raise SystemExit(f"Unknown setting {name!r}; choose from {list(defaults)}")
        default = defaults[name]
        if is_dataclass(default):
            parsed[name] = apply_overrides(default, value)
        elif isinstance(default, date):
            parsed[name] = default.fromisoformat(value)
        else:
            parsed[name] = tuple(value) if isinstance(value, list) else value
    return parsed


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marketframe", description="Market forecasting on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        return sub

    def add_input_args(sub: argparse.ArgumentParser) -> None:
        sub.add_argument("--data", required=True, help="folder of the landed tables")
        sub.add_argument("--symbols", nargs="+", help="default: all")
        sub.add_argument("--start", type=date.fromisoformat, help="first bar date")
        sub.add_argument(
            "--end", type=date.fromisoformat, help="first bar date to leave out"
        )
        sub.add_argument(
            "--config", type=json.loads, default={}, help="settings as a JSON object"
        )

    runs = {
        "sequence-run": _sequence_run,
        "automl-run": _automl_run,
        "scoring-run": _scoring_run,
    }
    for name, command in runs.items():
        add_input_args(run := add_command(name, command))
        run.add_argument(
            "--store", required=True, help="folder of the result tables and models"
        )
        run.add_argument(
            "--as-of", required=True, type=date.fromisoformat, help="the run's date"
        )
    publish = add_command("publish", _publish)
    publish.add_argument("--store", required=True, help="folder of the result tables")
    publish.add_argument("--preset", required=True, choices=RESULT_TABLES)
    publish.add_argument(
        "--run", required=True, type=int, help="the id that the run printed"
    )
    publish.add_argument(
        "--database",
        required=True,
        type=Path,
        help="JSON file with 'url' and 'properties'",
    )
    job = add_command("job", _job)
    job.add_argument("name", choices=sorted(get_jobs()), metavar="NAME")
    add_input_args(job)
    job.add_argument(
        "--quick", action="store_true", help="fit small models instead of full ones"
    )
    job.add_argument(
        "--store", help="where to store; required for a job that stores anything"
    )
    job.add_argument(
        "--output", help="new Parquet folder for the result; default: show some rows"
    )
    add_command("list", _list)
    return parser


def _sequence_run(options: argparse.Namespace) -> None:
    """Tune and train the recurrent model, and upsert its forecasts."""
    fixed_setting = Recurrent() if options.config.get("setting") is not None else None
    config = apply_overrides(SequenceConfig(setting=fixed_setting), options.config)
    print(
        sequence_run(
            *_load_inputs_and_store(build_session(), options), options.as_of, config
        )
    )


def _automl_run(options: argparse.Namespace) -> None:
    """Choose the best tabular model, and store its forecasts under a new run id."""
    config = apply_overrides(AutomlConfig(), options.config)
    print(
        automl_run(
            *_load_inputs_and_store(build_session(), options), options.as_of, config
        )
    )


def _scoring_run(options: argparse.Namespace) -> None:
    """Score with the last chosen tabular model, and store its forecasts under a new run id."""
    preset = apply_overrides(AutomlConfig(), options.config).preset
    print(
        scoring_run(
            *_load_inputs_and_store(build_session(), options), options.as_of, preset
        )
    )


def _publish(options: argparse.Namespace) -> None:
    """Deliver one run's results to a relational database."""
    database = Database(**json.loads(options.database.read_text()))
    store = Store(build_session(), options.store)
    publish_tables(store, RESULT_TABLES[options.preset], database, options.run)


def _job(options: argparse.Namespace) -> None:
    """Run one ready-made job."""
    job = get_jobs()[options.name]
    _, _, *optional_params = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    if ("store_dir" in defaults) != bool(options.store):
        hint = (
            "stores nothing, so it takes no"
            if options.store
            else "stores results, so it needs"
        )
        raise SystemExit(f"{options.name} {hint} --store")
    if options.quick and options.config:
        raise SystemExit("--quick chooses the settings, so it takes no --config")
    job_kwargs = _parse_overrides(defaults, options.config)
    if options.store:
        job_kwargs["store_dir"] = options.store
    if options.quick:
        job = getattr(quick, options.name, job)
    data = Excerpt(options.data, options.symbols, options.start, options.end)
    result = job(build_session(), data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in get_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _load_inputs_and_store(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[MarketData, Store]:
    inputs = MarketData(options.data, options.symbols, options.start, options.end)
    return inputs, Store(spark, options.store)
