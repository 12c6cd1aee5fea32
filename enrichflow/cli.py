"""Command-line entry point: ``python -m enrichflow <job> key=value ...`` (or ``enrichflow.cli``).

Options are ``key=value`` (a leading ``--`` is allowed).  Keys starting with
``spark.`` become session settings; the rest are job arguments.

Jobs:

* ``enrich-and-load pattern=<glob> person_table=<parquet path> table=<name> work=<folder>
  [location=<folder>]`` - the Avro enrich-and-load job; prints its counters.
* ``copy-avro path=<file> table=<name> work=<folder>`` - appends one Avro file to a table.
* ``simple-count data_dir=<folder> out=<folder>`` - writes the trace lines of the integer
  feed and prints the total count.
* ``run job=<module>.<function> data_dir=<folder> out=<folder>`` - runs any batch job of
  ``enrichflow.plans`` (for example ``logs.log_counts_per_run``) over the tables in
  ``data_dir`` and writes its result as Parquet to ``out``; prints the row count.
"""

from __future__ import annotations

import json
import logging
import sys
from collections.abc import Sequence

from enrichflow.session import build_session


def parse_options(args: Sequence[str]) -> dict[str, str]:
    """``key=value`` arguments as a dict; the value may itself contain ``=``."""
    options = {}
    for arg in args:
        key, sep, value = arg.lstrip("-").partition("=")
        if not sep:
            raise ValueError(f"expected key=value, got {arg!r}")
        options[key] = value
    return options


def main(argv: Sequence[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv:
        print(__doc__)
        return 2
    job, options = argv[0], parse_options(argv[1:])
    # Job progress (previews, counters, per-batch counts) goes to stderr; results to stdout.
    logging.basicConfig(level=logging.INFO, stream=sys.stderr,
                        format="%(asctime)s %(name)s %(levelname)s %(message)s")
    conf = {k: v for k, v in options.items() if k.startswith("spark.")}
    args = {k: v for k, v in options.items() if not k.startswith("spark.")}
    spark = build_session(f"enrichflow-{job}", master=args.pop("master", None), conf=conf)
    if job == "enrich-and-load":
        from enrichflow.plans.ingest import enrich_and_load
        person_table = spark.read.parquet(args["person_table"])
        _, counters = enrich_and_load(spark, args["pattern"], person_table, args["table"],
                                      args["work"], args.get("location"))
        print(json.dumps(counters))
    elif job == "copy-avro":
        from enrichflow.plans.ingest import copy_avro_to_table
        added = copy_avro_to_table(spark, args["path"], args["table"], f"{args['work']}/staging",
                                   args.get("location"))
        print(json.dumps({"appended": added.count()}))
    elif job == "simple-count":
        from enrichflow.plans.numbers import simple_count_traced
        traced = simple_count_traced(spark, args["data_dir"])
        traced.write.mode("errorifexists").parquet(args["out"])
        from enrichflow.plans.numbers import report_total
        print(json.dumps({"total": report_total(traced)}))
    elif job == "run":
        import importlib
        module_name, _, function_name = args["job"].rpartition(".")
        module = importlib.import_module(f"enrichflow.plans.{module_name}")
        result = getattr(module, function_name)(spark, args["data_dir"])
        result.write.mode("errorifexists").parquet(args["out"])
        print(json.dumps({"job": args["job"], "rows": spark.read.parquet(args["out"]).count()}))
    else:
        raise ValueError(f"unknown job {job!r}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
