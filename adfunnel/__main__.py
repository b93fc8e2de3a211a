"""Run one job and publish its result: ``python -m adfunnel JOB BASE OUT [name=value ...]``.

JOB is a job function of ``adfunnel.plans`` or ``adfunnel.streaming`` (for example
``paid_media_daily`` or ``reconcile_three_way``), BASE the folder holding the tables, OUT the
folder the result is published to as its next version. ``name=value`` pairs become keyword
arguments of the job (dates as ISO text, numbers as numbers). Submit it with ``spark-submit``
on a cluster; the session's own settings are kept.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from adfunnel.plans import channel, cohort, experiment, flagship, leads, quality, reconcile, spend
from adfunnel.streaming import alerts, restatements, stage_counts

MODULES = [flagship, cohort, quality, channel, experiment, reconcile, leads, spend, stage_counts, restatements,
           alerts]


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if inspect.isfunction(fn) and fn.__module__ == m.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def parse_value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    from adfunnel.session import build_session
    from adfunnel.sources.sinks import publish_snapshot

    ap = argparse.ArgumentParser(prog="python -m adfunnel", description=__doc__.splitlines()[0])
    ap.add_argument("job")
    ap.add_argument("base")
    ap.add_argument("out")
    ap.add_argument("params", nargs="*", help="name=value keyword arguments of the job")
    ap.add_argument("--min-rows", type=int, default=0, help="publish only when the result has this many rows")
    args = ap.parse_args(argv)
    kwargs = dict(p.split("=", 1) for p in args.params)
    fn = find_job(args.job)
    spark = build_session(app_name=f"adfunnel-{args.job}")
    result = fn(spark, args.base, **{k: parse_value(v) for k, v in kwargs.items()})
    published, rows = publish_snapshot(result, args.out, args.min_rows)
    print(json.dumps({"job": args.job, "published": published, "rows": rows, "out": args.out}))
    return 0 if published else 1


if __name__ == "__main__":
    sys.exit(main())
