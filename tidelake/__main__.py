"""Run one job from the command line.

    python -m tidelake <job> <tables_dir> [--out DIR] [--result PATH] [--show N] [--master URL]

The job's result is written as Parquet to ``--result`` when given, else its first rows are shown.
``--out`` names the folder the job writes its own tables and checkpoints to (re-running a stream
job with the same folder resumes it). ``python -m tidelake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidelake.plans import consumers, contacts, ingestion, lake, matches, metrics, objects, people, pods, publishing, services, streams, topics

MODULES = (consumers, contacts, ingestion, lake, matches, metrics, objects, people, pods, publishing, services, streams, topics)


def jobs() -> dict:
    """Every public job: functions of the plan modules whose first parameters are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidelake", description="Run a tidelake job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="folder for the job's own tables and checkpoints")
    parser.add_argument("--result", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --result is given")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit or the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    fn = available[args.job]
    folder = next((p for p in ("out", "target") if p in inspect.signature(fn).parameters), None)
    if args.out and not folder:
        parser.error(f"{args.job} writes no tables of its own; use --result")
    from tidelake.session import build_session

    spark = build_session(f"tidelake-{args.job}", master=args.master)
    kwargs = {folder: args.out} if args.out else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.result:
        result.write.mode("errorifexists").parquet(args.result)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
