"""Command that runs a predefined query by name."""

from argparse import Action, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from inspect import Parameter, signature

from pyspark.sql import SparkSession

from orderwake.cli import options
from orderwake.plans.catalog import QUERIES


def add_commands(subparsers: Action) -> None:
    parser = options.add_command(subparsers, query)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(map(_description, QUERIES.values()))
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="folder with a <table>.parquet per table"
    )
    options.add_key_value_option(parser, "--set", "a parameter of the query")
    options.add_output_option(parser)


def _get_optional_parameters(function: Callable) -> dict[str, Parameter]:
    parameters = signature(function).parameters.items()
    return {
        name: param for name, param in parameters if param.default is not param.empty
    }


def _description(function: Callable) -> str:
    defaults = "".join(
        f" [{name}={param.default}]"
        for name, param in _get_optional_parameters(function).items()
    )
    return f"  {function.__name__}{defaults}\n      {function.__doc__}"


def _parse_argument(function: Callable, name: str, text: str) -> object:
    parameters = _get_optional_parameters(function)
    if name not in parameters:
        raise options.UsageError(f"{function.__name__} has no parameter {name}")
    param_type = parameters[name].annotation
    try:
        return getattr(param_type, "fromisoformat", param_type)(text)
    except ValueError as error:
        raise options.UsageError(f"{name}: {error}") from error


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made reports, models and job runs on a folder of tables."""
    function = QUERIES[args.name]
    query_kwargs = {
        name: _parse_argument(function, name, text) for name, text in args.set
    }
    options.write_or_show(function(spark, args.data, **query_kwargs), args)
