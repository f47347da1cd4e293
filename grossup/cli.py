"""Command-line interface: ``python -m grossup JOB DATA_DIR --folder FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grossup.errors import DataError, SettingsError, TableExistsError
from grossup.operators.file_weights import WeightColumns
from grossup.plans import (
    analysis,
    comparison,
    corrections,
    curated,
    estimation,
    freezing,
    full_run,
    historic,
    imputation,
    mapping,
    new_questions,
    own_files,
    publication,
    quality,
    staging,
    storage,
)
from grossup.questionnaire import BUSINESS, NONPROFIT
from grossup.session import session_builder
from grossup.settings import DEFAULT_SETTINGS, IF_EXISTS_MODES, Clips, Settings, Trim
from grossup.streaming import replay

Job = Callable[[SparkSession, str, Settings], DataFrame]

JOB_MODULES = (
    staging,
    own_files,
    quality,
    freezing,
    corrections,
    mapping,
    historic,
    imputation,
    estimation,
    new_questions,
    publication,
    full_run,
    comparison,
    curated,
    storage,
    analysis,
    replay,
)
BOOLEAN_SETTINGS = tuple(
    name for name, value in vars(DEFAULT_SETTINGS).items() if isinstance(value, bool)
)

# Job-specific options, passed to the job as keyword arguments of the same name.
JOB_OPTIONS = {
    "old": {"help": "the earlier stored table to compare"},
    "new": {"help": "the later stored table to compare"},
    "keys": {"nargs": "+", "help": "the columns on which two runs are matched"},
    "value": {"help": "the column whose sums are compared"},
    "tolerance": {
        "type": float,
        "help": "how far apart two numbers may be and count as the same",
    },
    "columns": {"nargs": "+", "help": "the columns in which two runs are compared"},
    "table": {"help": "the stored table to export or to weight"},
    "names": {
        "nargs": "+",
        "metavar": "ROLE=COLUMN",
        "help": "what the table to weight calls its columns",
    },
    "schemas": {
        "nargs": "+",
        "help": "CSV or TOML files of column types; the first to name a column wins",
    },
    "documents": {"help": "folder of whole JSON documents to stage"},
    "layout": {"help": "CSV file of an export's columns"},
    "rename_map": {"help": "CSV file of a historic extract's old and new column names"},
}


def jobs() -> dict[str, Job]:
    """Return all public functions whose parameters start with ``(spark, data_dir, settings)``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "data_dir", "settings"]
    }


def build_parser() -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name:32} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="grossup",
        description="Run one job over a folder of input tables.",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("job", choices=jobs(), metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder of <table>.parquet or <table>.csv"
    )
    parser.add_argument(
        "--result",
        default=None,
        help="write the job's result here as Parquet instead of showing it",
    )
    parser.add_argument(
        "--folder", help="where stage tables and files go; give it again to restart"
    )
    parser.add_argument(
        "--frozen-version",
        type=int,
        help="start from this version frozen in the folder",
    )
    parser.add_argument(
        "--review-folder",
        help="folder of marked amendments.csv, additions.csv and deletions.csv",
    )
    parser.add_argument(
        "--layout-folder",
        help="folder of <output>.csv layouts that replace the usual columns",
    )
    parser.add_argument("--survey-type", choices=(BUSINESS, NONPROFIT))
    parser.add_argument("--year", type=int)
    parser.add_argument("--run", type=int)
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="today by default",
    )
    parser.add_argument("--clips", type=float, nargs=2, metavar=("UPPER", "LOWER"))
    parser.add_argument(
        "--trim",
        type=int,
        nargs=3,
        metavar=("LOWER_PERCENT", "UPPER_PERCENT", "THRESHOLD"),
    )
    parser.add_argument("--least-ratios", type=int)
    parser.add_argument("--expansion-donors", type=int)
    parser.add_argument("--least-donors", type=int)
    parser.add_argument(
        "--outputs", nargs="*", help="the files that a whole run writes"
    )
    parser.add_argument(
        "--existing",
        choices=IF_EXISTS_MODES,
        help="what curated_statistics does with finished tables",
    )
    for int_option in ("seed", "stream-batch-bytes", "state-partitions"):
        parser.add_argument(f"--{int_option}", type=int)
    for option, kwargs in JOB_OPTIONS.items():
        parser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    for flag in BOOLEAN_SETTINGS:
        parser.add_argument(
            f"--{flag.replace('_', '-')}", action=argparse.BooleanOptionalAction
        )
    return parser


def read_settings(args: argparse.Namespace) -> Settings:
    """Build ``Settings`` from the parsed arguments, using defaults for any not provided."""
    overrides = {
        name: value
        for name, value in vars(args).items()
        if name in vars(DEFAULT_SETTINGS)
    }
    builders = {"clips": Clips, "trim": Trim, "outputs": lambda *names: names}
    return Settings(
        **{
            name: builders[name](*value) if name in builders else value
            for name, value in overrides.items()
        }
    )


def read_job_options(args: argparse.Namespace) -> dict[str, object]:
    """Return the job-specific options, raising ``SettingsError`` if one is unsupported or a required one is missing."""
    options = {name: value for name, value in vars(args).items() if name in JOB_OPTIONS}
    try:
        if "names" in options:
            options["names"] = WeightColumns(
                **dict(pair.partition("=")[::2] for pair in options["names"])
            )
        inspect.signature(jobs()[args.job]).bind(None, args.data_dir, **options)
    except TypeError as exc:
        raise SettingsError(f"{args.job}: {exc}") from None
    return options


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Log the error and return 1 if the data or settings are invalid or an output table already exists."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("grossup")
    logger.setLevel(logging.INFO)
    try:
        settings = read_settings(args)
        options = read_job_options(args)
        spark = session_builder(args.job).getOrCreate()
        result = jobs()[args.job](spark, args.data_dir, settings, **options)
    except (DataError, SettingsError, TableExistsError) as exc:
        logger.error("%s", exc)
        return 1
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=40)
    return 0
