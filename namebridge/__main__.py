"""Link company names to a register. Inputs are pipe-delimited files, or Parquet tables named *.parquet."""

import argparse
import json
from collections.abc import Callable
from dataclasses import asdict, replace
from importlib import import_module
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from namebridge.functions.cleaning import Cleaning, with_clean_name
from namebridge.linker import Linker
from namebridge.operators.costs import Costs
from namebridge.operators.index import CANDIDATES
from namebridge.operators.profiling import profile_register
from namebridge.operators.readings import READING_COLUMNS, Readings
from namebridge.operators.tuning import FULL_SEARCH, QUICK_SEARCH
from namebridge.plans.parallel import repartition_small_scan
from namebridge.release import load_linker
from namebridge.session import get_session
from namebridge.sources.delimited import read_input
from namebridge.sources.link_files import (
    recover_links,
    roll_back_links,
    write_ordered_links,
)
from namebridge.sources.tables import get_table_schema
from namebridge.sources.versions import Versions

SEARCH_PRESETS = {"full": FULL_SEARCH, "quick": QUICK_SEARCH}


def train(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Train a linker and save it; a stopped run goes on from its saved stages."""
    search = SEARCH_PRESETS[options.search]
    readings = options.readings and Readings.of(
        read_input(spark, options.readings, READING_COLUMNS, missing=("",))
    )
    linker = Linker(
        cleaning=Cleaning(transliterate=options.transliterate, readings=readings),
        candidates=options.candidates,
        trees=replace(search, n=options.settings or search.n),
        costs=Costs(wrong_link=options.wrong_link_cost),
    )
    register = repartition_small_scan(
        read_input(spark, options.companies, get_table_schema("companies"))
    )
    labelled = repartition_small_scan(
        read_input(spark, options.labelled, get_table_schema("labelled_names"))
    )
    return asdict(linker.fit(register, labelled, options.model).report)


def link(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Link records with a saved linker, and write test_index|company_id in id order."""
    source = read_input(
        spark, options.source, get_table_schema("source_names", "test_index", "name")
    )
    return {
        "links": write_ordered_links(
            load_linker(spark, options.model).link(source), options.output
        )
    }


def recover(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Finish a delivery of links that was stopped midway, or go back to the one before."""
    return {
        "links": (roll_back_links if options.roll_back else recover_links)(
            spark, options.output
        )
    }


def profile(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Count a register's missing, repeated, short and numbered names."""
    register = repartition_small_scan(
        read_input(spark, options.companies, get_table_schema("companies"))
    )
    return profile_register(with_clean_name(register)).first().asDict()


def run(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run one of the ready-made jobs, and publish its result as a Parquet table."""
    saves = "work_dir" in signature(options.job).parameters
    kept = {"work_dir": options.work_dir or f"{options.output}/work"} if saves else {}
    with Versions(spark, options.output).publish() as version:
        result = version.write_table("result", options.job(spark, options.data, **kept))
    return {"result": f"{version.path}/result", "rows": result.rows, **kept}


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"namebridge.queries.{module}"), function)
    except (AttributeError, ImportError):
        raise argparse.ArgumentTypeError(
            f"there is no job {name}; the README lists them"
        ) from None


def parse(arguments: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="namebridge", description=__doc__)
    commands = parser.add_subparsers(required=True)
    paths = {
        "companies": "the register: company_id, name",
        "labelled": "labelled names: train_index, name, company_id",
        "source": "records to link: test_index, name",
        "model": "folder of the saved linker",
        "data": "folder of the input tables",
        "output": "folder to publish the result in",
    }

    def add(command, *needs: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for path in needs:
            added.add_argument(f"--{path}", required=True, help=paths[path])
        return added

    training = add(train, "companies", "labelled", "model")
    training.add_argument(
        "--search",
        choices=SEARCH_PRESETS,
        default="full",
        help="100 tree settings, or two",
    )
    training.add_argument(
        "--settings", type=int, help="any other number of settings to try"
    )
    training.add_argument(
        "--candidates", type=int, default=CANDIDATES, help="companies to score per name"
    )
    training.add_argument(
        "--wrong-link-cost", type=int, default=Costs.wrong_link, help="in missed links"
    )
    training.add_argument(
        "--transliterate", action="store_true", help="match names across scripts"
    )
    training.add_argument(
        "--readings", help="table of text and spelling to read all names by"
    )
    add(link, "source", "model", "output")
    add(recover, "output").add_argument(
        "--roll-back", action="store_true", help="make the earlier links current"
    )
    add(profile, "companies")
    running = add(run, "data", "output")
    running.add_argument(
        "job", type=find_job, help="module and name, as in recall.blocking_misses"
    )
    running.add_argument(
        "--work-dir",
        help="folder for what the job saves and loads (default: OUTPUT/work)",
    )
    return parser.parse_args(arguments)


def main(arguments: list[str] | None = None) -> None:
    options = parse(arguments)
    print(
        json.dumps(
            options.command(SparkSession.getActiveSession() or get_session(), options),
            indent=2,
        )
    )


if __name__ == "__main__":
    main()
