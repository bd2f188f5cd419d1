"""Command line: run one job over a table root and show or write the result.

    python -m costlens <job> <table_root> [--as-of YYYY-MM-DD] [--by COL,...]
                       [--param NAME=VALUE ...] [--out PATH] [--show N]
    python -m costlens --list

Results are shown or written in the report's reading order (see
:mod:`costlens.plans.presentation`).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from costlens import jobs
from costlens.plans.presentation import ordered


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def parse_params(fn, pairs: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` pairs as keyword arguments of ``fn``, typed like each parameter's default."""
    signature = inspect.signature(fn).parameters
    out: dict[str, object] = {}
    for pair in pairs:
        name, sep, text = pair.partition("=")
        if not sep or name not in signature or name in ("spark", "path"):
            raise ValueError(f"not a parameter of {fn.__name__}: {pair}")
        default = signature[name].default
        if isinstance(default, bool):
            out[name] = text.strip().lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            out[name] = type(default)(text)
        else:
            out[name] = text
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="costlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="table root holding <table>.parquet datasets")
    parser.add_argument("--as-of", dest="as_of", help="reporting date for date-dependent reports")
    parser.add_argument("--by", help="comma-separated columns to slice a dashboard measure by")
    parser.add_argument("--param", action="append", default=[],
                        help="NAME=VALUE for another parameter of the job (repeatable)")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error("give a job from --list and a table root")
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    if args.by and "by" in inspect.signature(fn).parameters:
        kwargs["by"] = tuple(c.strip() for c in args.by.split(",") if c.strip())
    try:
        kwargs.update(parse_params(fn, args.param))
    except ValueError as exc:
        parser.error(str(exc))
    spark = SparkSession.builder.appName(f"costlens-{args.job}").getOrCreate()
    df = ordered(args.job, fn(spark, args.root, **kwargs))
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
