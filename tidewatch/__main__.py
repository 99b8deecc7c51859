"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files tidewatch.zip --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        tidewatch/__main__.py top_words /data/posts --out /data/reports/top_words --param hours=[8,10]

or ``python -m tidewatch ...`` with a local master.  ``--param name=value``
passes a job parameter; the value is read as JSON when it parses (numbers,
lists, quoted strings) and as a plain string otherwise.  ``--list`` prints the
jobs.  The session gets :func:`tidewatch.session.cluster_conf`; the
checkpoint folder must come from the deployment (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewatch import session
from tidewatch.plans import jobs as batch_jobs
from tidewatch.sources.tables import Inputs
from tidewatch.streaming import jobs as stream_jobs


def available_jobs() -> dict[str, Callable]:
    """Public functions of the job modules taking (spark, data_dir, ...) and returning a DataFrame."""
    found = {}
    for module in (batch_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def parse_param(text: str) -> tuple[str, object]:
    name, sep, raw = text.partition("=")
    if not sep or not name:
        raise ValueError(f"expected name=value, got {text!r}")
    try:
        value = json.loads(raw)
    except json.JSONDecodeError:
        value = raw
    if isinstance(value, list):
        value = tuple(value)
    return name, value


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewatch", description="Run one tidewatch job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--dump", action="append", default=[], help="JSON-lines dump to read instead of the posts table")
    parser.add_argument("--stop-file", help="text file with one stop word on each line")
    parser.add_argument("--out", help="Parquet folder for the result (overwritten)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        print("\n".join(sorted(found)))
        return 0
    if not args.job or not (args.data_dir or args.dump) or not args.out:
        parser.error("job, --out and data_dir or --dump are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; --list shows the jobs")
    params = dict(parse_param(p) for p in args.param)
    if spark is None:
        spark = session.configure(SparkSession.builder.appName(f"tidewatch-{args.job}")).getOrCreate()
    session.ensure_checkpoint_dir(spark)
    source = args.data_dir
    if args.dump or args.stop_file:
        source = Inputs(args.data_dir or "", tuple(args.dump), args.stop_file)
    result = found[args.job](spark, source, **params)
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
