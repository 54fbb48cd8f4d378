"""Command-line interface: `python -m modelwarden.llm QUERY --data FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from modelwarden.llm import queries
from modelwarden.session import build_session
from modelwarden.sources.tables import MissingInput
from modelwarden.sources.workspace import scratch_scope

QUERIES = (
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.licence_families,
    queries.katz_scores,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "modelwarden.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder that holds the input tables under their names",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.query(spark, args.data).write.parquet(args.output)
    except MissingInput as exc:
        parser.error(str(exc))


if __name__ == "__main__":
    main()
