"""Run a corpus operator on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallylake.llm import queries
from tallylake.session import build_session
from tallylake.sources.parquet import write_parquet

_QUERIES = (
    queries.page_articles,
    queries.quality_scores,
    queries.language_model_scores,
    queries.documents_without_boilerplate,
    queries.documents_without_repeats,
    queries.near_duplicate_groups,
    queries.document_fingerprints,
    queries.nearest_embeddings,
    queries.mixed_documents,
    queries.packed_documents,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallylake.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "--data",
            required=True,
            help="folder that holds the input tables as NAME.parquet",
        )
        command.add_argument(
            "--save",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
        command.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    write_parquet(
        arguments.query(
            SparkSession.getActiveSession() or build_session(), arguments.data
        ),
        arguments.save,
    )


if __name__ == "__main__":
    main()
