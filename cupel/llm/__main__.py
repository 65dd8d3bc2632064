"""Command-line interface for the corpus jobs: ``python -m cupel.llm JOB FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from cupel.llm.jobs import JOBS
from cupel.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cupel.llm")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("``", "").replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="folder that holds documents.parquet")
        subparser.add_argument(
            "--output",
            help="write the result to this new folder as Parquet, instead of showing it",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    result_df = args.job(build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
