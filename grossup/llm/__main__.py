"""Command-line interface: ``python -m grossup.llm JOB DATA_DIR RESULT``."""

import argparse
import inspect
from collections.abc import Sequence

from grossup.llm import jobs
from grossup.session import session_builder

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="grossup.llm",
        description="Apply one corpus operator to a folder of tables.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:28} {inspect.getdoc(job)}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="folder of documents.parquet and the job's other tables",
    )
    parser.add_argument(
        "result", metavar="RESULT", help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = session_builder(args.job).getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
