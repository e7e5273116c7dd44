"""Apply a text operator to the tables of a folder, from a shell or a scheduler."""

import argparse
from collections.abc import Sequence

from ratebook.llm import queries
from ratebook.session import build_session

_JOBS = (
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.deduplicated_spans,
    queries.near_duplicates,
    queries.personal_data,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.chat_examples,
    queries.source_mix,
    queries.deduplicated_lines,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then save its result or show the first rows."""
    args = _parser().parse_args(argv)
    try:
        result_df = args.job(build_session(f"ratebook {args.job.__name__}"), args.input)
    except FileNotFoundError as error:
        raise SystemExit(f"ratebook.llm: {error}") from error
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m ratebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new folder, as Parquet"
        )
        subparser.set_defaults(job=job)
    return parser
