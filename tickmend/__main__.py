"""Run one job from the command line: `python -m tickmend JOB --input FOLDER --output FOLDER`."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from tickmend.jobs.catalog import JOBS
from tickmend.session import build_session
from tickmend.settings import DEFAULT_SETTINGS, Settings

# Settings exposed as command-line options, which override the settings file.
_OPTIONS = {
    "output": (str, "folder for the tables, files and checkpoints that the job keeps"),
    "today": (date.fromisoformat, "the day that the run is for, as yyyy-mm-dd"),
    "delay_days": (int, "how many days before today history ends"),
    "history_floor": (date.fromisoformat, "the oldest day to load, as yyyy-mm-dd"),
}


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:26}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tickmend",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--settings", help="TOML file of settings")
    parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    for name, (converter, help_text) in _OPTIONS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=converter, help=help_text
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s - %(levelname)s - %(message)s", datefmt="%Y-%m-%d %H:%M:%S"
    )
    logging.getLogger("tickmend").setLevel(logging.INFO)
    settings = Settings.from_toml(args.settings) if args.settings else DEFAULT_SETTINGS
    overrides = {
        name: value for name in _OPTIONS if (value := getattr(args, name)) is not None
    }
    result_df = JOBS[args.job](
        build_session(args.master), args.input, replace(settings, **overrides)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
