"""Tests for the command-line interface."""

import inspect

import pandas as pd

from panelcast.catalog import JOBS
from panelcast.cli import build_parser


def test_every_job_has_documented_subcommand_with_matching_defaults():
    parser = build_parser()
    for name, job in JOBS.items():
        assert name in parser.format_help()
        options = vars(parser.parse_args([name, "tables"]))
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            assert options[parameter.name] == parameter.default
