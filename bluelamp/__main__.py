"""Run one job from the command line.

    python -m bluelamp force_stats /data/police --out /data/reports/force_stats
    python -m bluelamp crimes_near_point /data/police --param lat=52.63 --param lng=-1.13 --param radius_m=500

Without ``--out`` the first rows are printed. Parameters are passed as ``name=value``; values are
read as JSON when they parse (numbers, lists such as polygons) and as text otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from bluelamp.plans import crimes, directory, ingest, mutations, snapshots, stats, streaming
from bluelamp.session import local_session

PLAN_MODULES = (stats, crimes, ingest, directory, mutations, snapshots, streaming)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                sig = inspect.signature(fn)
                if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                    found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="bluelamp", description="Run a bluelamp job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    kwargs = dict(p.split("=", 1) for p in args.param)
    if "poly" in kwargs:
        kwargs["poly"] = [tuple(v) for v in _value(kwargs["poly"])]
    kwargs = {k: (_value(v) if isinstance(v, str) else v) for k, v in kwargs.items()}

    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]"))
    else:
        spark = SparkSession.builder.appName(f"bluelamp-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
