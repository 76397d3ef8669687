"""Run Starshelf's jobs and queries. Paths may be on any file system that Spark can reach."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starshelf import queries
from starshelf.analyses.reviewers import reviews_by
from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.plans import backfill, export, layouts, report, validation
from starshelf.plans.incremental import CurrentReviews, YearlyProductTotals
from starshelf.session import build_session
from starshelf.sources.json_lines import load_undeclared, read_dump, read_dump_lines
from starshelf.sources.schema_discovery import discover_schema
from starshelf.streaming import boards, ingest, monitors, sessions

MERGED_TABLES = {
    "current-reviews": CurrentReviews,
    "yearly-totals": YearlyProductTotals,
}
STREAM_JOBS = {
    "ingest-json": ingest.JsonIngest,
    "drop-redeliveries": ingest.DropRedeliveries,
    "yearly-counts": boards.YearlyReviewCounts,
    "yearly-leaderboards": boards.YearlyLeaderboards,
    "top-rated": boards.TopRatedProducts,
    "controversial": boards.ControversialProducts,
    "trending": boards.TrendingProducts,
    "late-reviews": monitors.LateReviews,
    "outliers": monitors.OutlierRatings,
    "sessions": sessions.ReviewerSessions,
}


def _report(args: argparse.Namespace) -> None:
    """Print or store the fifteen analyses of a JSON Lines dump."""
    settings = report.ReportSettings(
        _years(args), args.places, args.yearly_places, args.pool, args.url_prefix
    )
    sections = report.build_report_from_dump(build_session(), args.dump, settings)
    if unknown := set(args.section) - set(sections):
        raise SystemExit(
            f"no such section: {', '.join(unknown)}; there are {', '.join(sections)}"
        )
    sections = {name: sections[name] for name in args.section or sections}
    if args.output:
        report.union_sections(sections).repartition(1).write.save(
            args.output, args.format
        )
        return
    max_rows = max(args.places, args.yearly_places * len(list(settings.years)))
    for name, section in sections.items():
        sort_columns = [
            column for column in ("year", "rank") if column in section.columns
        ]
        print(name)
        section.orderBy(sort_columns or section.columns).show(max_rows, truncate=False)


def _export(args: argparse.Namespace) -> None:
    """Save the most active reviewers of a dump as one JSON Lines file."""
    reviews = read_dump(build_session(), args.dump, ["reviewer_id"])
    export.export_top_reviewers(reviews, args.output_dir, args.places)


def _schema(args: argparse.Namespace) -> None:
    """Show the fields of a dump and the types they are written with."""
    fields = discover_schema(read_dump_lines(build_session(), args.dump))
    _write_or_show(fields.orderBy("field", "json_type"), args)


def _load(args: argparse.Namespace) -> None:
    """Validate a dump and load it into clean and quarantine tables."""
    lines = read_dump_lines(build_session(), args.dump)
    statuses = validation.load_validated(lines, args.output_dir, _years(args))
    statuses.groupBy("status").count().orderBy("status").show()


def _load_inferred(args: argparse.Namespace) -> None:
    """Load a dump into a new table with an inferred schema, excluding large fields."""
    load_undeclared(
        read_dump_lines(build_session(), args.dump), args.table_dir
    ).printSchema()


def _reviewer(args: argparse.Namespace) -> None:
    """Look up all reviews by one reviewer."""
    _write_or_show(reviews_by(_read_table(args.reviews), args.reviewer_id), args)


def _partition_by_year(args: argparse.Namespace) -> None:
    """Write a reviews table partitioned by year."""
    layouts.write_by_year(_read_table(args.reviews), args.table_dir, _years(args))


def _partition_by_stars(args: argparse.Namespace) -> None:
    """Write a reviews table partitioned by star bucket."""
    layouts.write_by_stars(_read_table(args.reviews), args.table_dir)


def _backfill(args: argparse.Namespace) -> None:
    """Backfill the yearly report, skipping years that were already processed."""
    years = backfill.backfill_yearly_report(
        _read_table(args.reviews), args.report_dir, args.first_year, args.last_year
    )
    print("stored:", *years)


def _merge(args: argparse.Namespace) -> None:
    """Merge a batch of deliveries into a table, initializing it from the archive on first run."""
    job = MERGED_TABLES[args.table](build_session(), args.table_dir)
    if not job.table.exists():
        job.load_archive(_read_table(args.archive))
    job.merge(_read_table(args.deliveries), args.batch_id)
    for folder in job.table.superseded_folders():
        print("no longer needed:", folder)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    if (args.job == "outliers") != (args.archive is not None):
        raise SystemExit("--archive is needed for the outliers job, and for no other")
    archive_args = [_read_table(args.archive)] if args.archive else []
    job = STREAM_JOBS[args.job](build_session(), args.job_dir, *archive_args)
    if args.every:
        job.start(
            job.watch(args.inbox_dir), processingTime=args.every
        ).awaitTermination()
    else:
        job.catch_up(args.inbox_dir)


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query on a data folder."""
    _write_or_show(
        queries.get_query_catalog()[args.name](build_session(), args.data_dir), args
    )


def _list(_args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in queries.get_query_catalog().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _read_table(path: str) -> DataFrame:
    return build_session().read.parquet(path)


def _years(args: argparse.Namespace) -> YearRange:
    return YearRange(args.first_year, args.last_year)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.save(args.output, args.format)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    defaults = report.DEFAULT_SETTINGS
    arg_specs = {
        "dump": {"help": "a JSON Lines file, or a folder of them"},
        "reviews": {"help": "a Parquet table of reviews"},
        "archive": {"help": "a Parquet table of reviews"},
        "deliveries": {"help": "a Parquet table of deliveries"},
        "data_dir": {
            "help": "the folder with the tables reviews, review_lines and review_feed"
        },
        "job_dir": {"help": "the job's own folder, for its progress and its output"},
        "table": {"choices": MERGED_TABLES},
        "job": {"choices": STREAM_JOBS},
        "name": {
            "choices": queries.get_query_catalog(),
            "metavar": "name",
            "help": "see the list command",
        },
        "--archive": {
            "help": "the Parquet table of reviews that outliers are measured against"
        },
        "--batch-id": {
            "type": int,
            "required": True,
            "help": "each id, from 0, is merged once",
        },
        "--every": {
            "help": "keep running at an interval like '1 minute' instead of stopping"
        },
        "--first-year": {"type": int, "default": REPORT_YEARS.first},
        "--last-year": {"type": int, "default": REPORT_YEARS.last},
        "--places": {"type": int, "default": defaults.all_time_places},
        "--yearly-places": {"type": int, "default": defaults.yearly_places},
        "--pool": {"type": int, "default": defaults.pool_places},
        "--url-prefix": {
            "default": defaults.url_prefix,
            "help": "what product links start with",
        },
        "--section": {
            "action": "append",
            "default": [],
            "help": "only this one; may be repeated",
        },
        "--output": {"help": "write to this new folder instead of printing"},
        "--format": {"choices": ("parquet", "json", "orc"), "default": "parquet"},
        "--rows": {"type": int, "default": 100, "help": "the most rows to print"},
    }
    parser = argparse.ArgumentParser(prog="starshelf", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs.get(arg_name, {}))

    year_options = ("--first-year", "--last-year")
    output_options = ("--output", "--format")
    leaderboard_options = (
        "--places",
        "--yearly-places",
        "--pool",
        "--url-prefix",
        "--section",
    )
    add_command(
        "report", _report, "dump", *year_options, *leaderboard_options, *output_options
    )
    add_command("export", _export, "dump", "output_dir", "--places")
    add_command("schema", _schema, "dump", *output_options, "--rows")
    add_command("load", _load, "dump", "output_dir", *year_options)
    add_command("load-undeclared", _load_inferred, "dump", "table_dir")
    add_command(
        "reviewer", _reviewer, "reviews", "reviewer_id", *output_options, "--rows"
    )
    add_command("by-year", _partition_by_year, "reviews", "table_dir", *year_options)
    add_command("by-stars", _partition_by_stars, "reviews", "table_dir")
    add_command("backfill", _backfill, "reviews", "report_dir", *year_options)
    add_command(
        "merge", _merge, "table", "archive", "deliveries", "table_dir", "--batch-id"
    )
    add_command(
        "stream", _stream, "job", "inbox_dir", "job_dir", "--archive", "--every"
    )
    add_command("query", _query, "name", "data_dir", *output_options, "--rows")
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(args)
