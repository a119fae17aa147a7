"""Run a corpus job on a data set, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from searoom.llm import queries
from searoom.session import build_session

_JOBS = (
    queries.warc_round_trip,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.nearest_neighbours,
    queries.boilerplate_removal,
    queries.toxicity_severity,
    queries.simhash_groups,
    queries.token_counts,
    queries.repeated_passage_removal,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="searoom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder of the data set's Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session("searoom-llm"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
