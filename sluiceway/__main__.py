"""Command line: list the ready-made jobs, run one, or run configured transfers."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from sluiceway import plans
from sluiceway.session import build_session
from sluiceway.transfer import transfer


def get_available_jobs(*extra_params: str) -> dict[str, Callable]:
    """Return the `sluiceway.plans` functions that require exactly `spark`, `data_dir` and `extra_params`, by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            params = inspect.signature(function).parameters.values()
            if [param.name for param in params if param.default is param.empty] == [
                "spark",
                "data_dir",
                *extra_params,
            ]:
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_available_jobs() | get_available_jobs("key")
    parser = argparse.ArgumentParser("sluiceway", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, else local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the ready-made jobs")
    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--state", help="a folder from which the job goes on where its last run ended"
    )
    run_parser.add_argument(
        "--key-file",
        type=Path,
        help="a file with the 16, 24 or 32 bytes of the job's encryption key",
    )
    subparsers.add_parser("transfer", help="run transfers").add_argument(
        "config", nargs="+", type=Path, help="JSON files"
    )
    options = parser.parse_args(argv)

    if options.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    if options.command == "transfer":
        configs = [json.loads(path.read_text()) for path in options.config]
        transfer(build_session(options.master), *configs).show(len(configs))
        return

    optional_kwargs = {
        "state_dir": options.state,
        "key": options.key_file and options.key_file.read_bytes(),
    }
    job_kwargs = {
        name: value for name, value in optional_kwargs.items() if value is not None
    }
    try:
        inspect.signature(jobs[options.job]).bind(None, options.data_dir, **job_kwargs)
    except TypeError as exc:
        parser.error(f"{options.job}: {exc}")
    result_df = jobs[options.job](
        build_session(options.master), options.data_dir, **job_kwargs
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    logger = logging.getLogger("sluiceway")
    logger.setLevel(logging.INFO)
    logger.addHandler(logging.StreamHandler())
    main()
