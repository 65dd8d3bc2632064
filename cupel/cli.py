"""Command-line interface: ``cupel JOB FOLDER [options]``. Options are derived from each job's keyword arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from cupel.clock import run_clock
from cupel.jobs import JOBS, JOB_GROUPS
from cupel.operators.access import ACCESS_LEVELS
from cupel.plans.refresh import STEPS
from cupel.session import build_session
from cupel.sources.http import http_get

# Options whose argparse settings cannot be inferred from the type of their default value.
_JOB_OPTIONS = {
    "root": {
        "help": "warehouse folder; without it the job works in a scratch warehouse"
    },
    "target": {"help": "new folder to export to"},
    "as_of": {"type": run_clock, "help": "run time in ISO 8601; now by default"},
    "strict": {
        "action": "store_true",
        "help": "fail on an unreadable value instead of storing null",
    },
    "stop_after": {"choices": STEPS},
    "access": {"choices": ACCESS_LEVELS},
    "customer_ids": {"nargs": "+", "required": True},
    "start": {"type": date.fromisoformat},
    "end": {"type": date.fromisoformat},
    "cutoff": {"type": date.fromisoformat},
}


def build_parser() -> argparse.ArgumentParser:
    help_sections = (
        "\n".join(
            [
                f"{group}:",
                *(f"  {job.__name__}\n      {_get_job_summary(job)}" for job in jobs),
            ]
        )
        for group, jobs in JOB_GROUPS.items()
    )
    parser = argparse.ArgumentParser(
        prog="cupel",
        epilog="\n\n".join(help_sections),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs below"
    )
    for name, job in JOBS.items():
        _add_job_arguments(
            subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    output_path = args.pop("output")
    num_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)

    result_df = job(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    elif num_rows:
        result_df.show(num_rows, truncate=60)


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, source_param, *option_params = inspect.signature(job).parameters.values()
    parser.add_argument(source_param.name, help="folder to read from")
    for param in option_params:
        if param.name == "transport":
            live_kwargs = {
                "action": "store_const",
                "const": http_get,
                "help": "use the network, not the recordings",
            }
            parser.add_argument(
                "--live", dest=param.name, default=param.default, **live_kwargs
            )
        elif param.kind is not param.KEYWORD_ONLY:
            kwargs = _JOB_OPTIONS.get(
                param.name,
                {"type": type(param.default), "help": "default: %(default)s"},
            )
            default = run_clock() if param.name == "as_of" else param.default
            parser.add_argument(
                f"--{param.name.replace('_', '-')}", default=default, **kwargs
            )
    parser.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many of its rows"
    )
