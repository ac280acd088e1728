"""Command-line interface: `python -m panelcast JOB DATA_DIR [options]`. Options come from the job's signature."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from panelcast.catalog import JOBS
from panelcast.session import build_session
from panelcast.sources.tables import write_table


def _argparse_kwargs(annotation: object) -> dict:
    """Return the `add_argument` keyword arguments for a parameter with this type annotation."""
    if isinstance(annotation, UnionType):
        return _argparse_kwargs(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_argparse_kwargs(get_args(annotation)[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return (
        {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
        if annotation is date
        else {"type": annotation}
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result-dir",
            help=f"save the result as the Parquet table {name} in this folder",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            kwargs = _argparse_kwargs(parameter.annotation)
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = JOBS[job_name](build_session(job_name), **options)
    if result_dir is None:
        result_df.show()
    else:
        write_table(result_df, result_dir, job_name)
