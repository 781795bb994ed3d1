"""Run one corpus report on a data directory and write it as Parquet: `python -m chainhouse.llm --help`."""

import argparse
from collections.abc import Sequence

from chainhouse.llm import queries
from chainhouse.session import build_session

REPORTS = (
    queries.archived_pages,
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        "chainhouse.llm", description="Write a report on a text corpus as Parquet."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder with documents, labels, benchmark and pages"
        )
        subparser.add_argument("output_dir", help="a folder that does not exist yet")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
