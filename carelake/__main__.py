"""Run one job from the command line.

    python -m carelake JOB DATA_DIR [--param value ...] [--out PATH] [--show N]

JOB is a function of ``carelake.jobs`` (for example ``busiest_date``); extra
``--name value`` pairs become its keyword parameters (numbers are parsed).
With ``--out`` the result is written as Parquet to that new folder (an
existing folder is never replaced), otherwise its first rows are shown.  Session settings come from ``spark-submit``/``--conf`` as usual, with
the library's recommended settings applied on top.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from carelake import jobs
from carelake.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def _job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m carelake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args, rest = parser.parse_known_args(argv)
    if len(rest) % 2:
        parser.error("parameters come as --name value pairs")
    params = {rest[i].lstrip("-"): _value(rest[i + 1]) for i in range(0, len(rest), 2)}
    spark = build_session(app_name=f"carelake-{args.job}")
    df = getattr(jobs, args.job)(spark, args.data_dir, **params)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
