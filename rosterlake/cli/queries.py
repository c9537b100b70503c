"""Commands that list and run the built-in queries."""

import inspect
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterlake.cli.options import OPTIONAL_OUTPUT, moment, option, save_if_requested
from rosterlake.queries import Query, discover_queries

_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: moment,
    Sequence[str]: lambda text: text.split(","),
}


def queries(spark: SparkSession, args: Namespace) -> str:
    """List the built-in queries with their parameters."""
    return "\n".join(
        f"{name}({', '.join(_get_query_parameters(query_fn))}): {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in sorted(discover_queries().items())
    )


@option(
    "name",
    "a name from the queries command",
    choices=sorted(discover_queries()),
    metavar="name",
)
@option("--data", "folder of the datasets")
@option("--set", "give a parameter a value", action="append", metavar="NAME=VALUE")
@OPTIONAL_OUTPUT
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a folder of datasets."""
    query_fn = discover_queries()[args.name]
    parameters = _get_query_parameters(query_fn)
    kwargs = {}
    for setting in args.set or ():
        name, _, raw_value = setting.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{args.name} has no parameter {name!r}, only {list(parameters)}"
            )
        kwargs[name] = _PARSERS.get(parameters[name].annotation, str)(raw_value)
    return save_if_requested(query_fn(spark, args.data, **kwargs), args)


def _get_query_parameters(query_fn: Query) -> dict[str, inspect.Parameter]:
    """Return a query's parameters, excluding the leading Spark session and data folder."""
    return dict(list(inspect.signature(query_fn).parameters.items())[2:])


COMMANDS = (queries, query)
