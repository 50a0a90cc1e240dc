"""Command-line interface with one subcommand per job and options generated from the job's parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from broadsheet.jobs import (
    chain,
    clean,
    cluster,
    embed,
    index,
    ingest,
    maintain,
    serve,
    trending,
)
from broadsheet.plans import (
    cleaning,
    crawling,
    duplicates,
    embeddings,
    readers,
    search,
    storage,
    topics,
    trends,
)
from broadsheet.session import build_session
from broadsheet.sources.tables import Table
from broadsheet.workspace import cleanup_scratch_dirs

_QUERY_MODULES = (
    crawling,
    cleaning,
    duplicates,
    embeddings,
    topics,
    trends,
    search,
    readers,
    storage,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``broadsheet.plans``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on a directory of tables and write the result to ``output``, or show its first rows."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name!r}; choose one of: {', '.join(sorted(queries))}."
        )
    result_df = queries[name](spark, data_dir)
    return Table(spark, output).replace(result_df) if output else result_df


JOBS = (
    ingest.crawl,
    ingest.validate,
    ingest.archive,
    clean.clean,
    clean.backfill,
    clean.build_profiles,
    clean.detect_languages,
    clean.publish,
    clean.suppress_repeats,
    clean.drop_near_duplicates,
    embed.embed,
    embed.land_embeddings,
    embed.append_embeddings,
    embed.reembed,
    cluster.cluster,
    cluster.summarize,
    cluster.build_topic_index,
    cluster.assign_topics,
    cluster.attach_topics,
    trending.trending,
    trending.trending_stream,
    trending.score_updates,
    trending.count_coverage,
    trending.alert_spikes,
    trending.serve_topics,
    index.index,
    index.bulk_load,
    index.update_scores,
    index.build_keyword_index,
    index.update_keyword_index,
    index.build_vector_index,
    index.synchronize_indexes,
    index.upkeep,
    serve.search,
    serve.relate,
    serve.track_reading,
    serve.recommend,
    maintain.load_table,
    maintain.expire,
    maintain.expire_logs,
    maintain.list_superseded,
    chain.run_chain,
    chain.rebuild_search,
    query,
)


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter of ``target``, expanding config dataclasses into one option per field."""
    hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        hint = hints[name]
        flag = f"--{name.replace('_', '-')}"
        if dataclasses.is_dataclass(hint):
            _add_arguments(
                parser.add_argument_group(
                    f"{name} options", _strip_backticks(inspect.getdoc(hint))
                ),
                hint,
            )
        elif hint is bool:
            parser.add_argument(flag, action="store_true")
        elif hint is not SparkSession:
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=(typing.get_args(hint) or [hint])[0],
                nargs="+" if typing.get_origin(hint) is Sequence else None,
                required=required,
                default=None if required else parameter.default,
                help=(
                    None
                    if required or not parameter.default
                    else "default: %(default)s"
                ),
            )


def _call_with_arguments(target: Callable, values: dict):
    hints = typing.get_type_hints(target)
    kwargs = {
        name: (
            _call_with_arguments(hints[name], values)
            if dataclasses.is_dataclass(hints[name])
            else values[name]
        )
        for name in inspect.signature(target).parameters
    }
    return target(**kwargs)


def _strip_backticks(docstring: str) -> str:
    return docstring.replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="broadsheet", description="News analytics jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in JOBS:
        description = _strip_backticks(inspect.getdoc(job))
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its report, if any. Create and stop a Spark session unless one is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    session = spark or build_session(f"broadsheet {args.command}")
    try:
        report = _call_with_arguments(args.job, {**vars(args), "spark": session})
        if isinstance(report, DataFrame):
            report.show(100, truncate=60)
        elif report is not None:
            print(report)
    finally:
        if spark is None:
            cleanup_scratch_dirs(session)
            session.stop()
