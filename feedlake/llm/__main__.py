"""Command-line interface for the corpus queries: `python -m feedlake.llm QUERY --data FOLDER`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedlake.llm import queries
from feedlake.session import build_session

QUERIES = (
    queries.balanced_shards,
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.length_batches,
    queries.nearest_vectors,
    queries.personal_data,
    queries.piece_encoding,
    queries.predicted_languages,
    queries.token_counts,
    queries.near_duplicate_groups,
    queries.deduplicated_lines,
    queries.filter_interactions,
    queries.vector_clusters,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in the arguments, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="feedlake.llm", description="Corpus jobs on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = subcommands.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--data", required=True, help="the folder of the corpus tables"
        )
        command.add_argument(
            "--output", help="a new folder for the result; else some is shown"
        )
    args = parser.parse_args(argv)
    result = args.query(SparkSession.getActiveSession() or build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
