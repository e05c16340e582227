"""Run one job over a folder of tables and store its result.

    python -m carecall reminder_cohort --tables /data/outreach --out /data/out/reminders --as-of 2024-03-18

Any function of ``carecall.plans.jobs`` or ``carecall.plans.streams`` that
takes (spark, tables) can be named; ``--as-of`` is passed to jobs that take
a run date.
"""

from __future__ import annotations

import argparse
import inspect

from carecall.plans import jobs, streams
from carecall.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="carecall")
    p.add_argument("job")
    p.add_argument("--tables", required=True, help="folder holding the programme's tables")
    p.add_argument("--out", required=True, help="where to write the result as Parquet")
    p.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD")
    p.add_argument("--master", default=None)
    a = p.parse_args(argv)
    fn = getattr(jobs, a.job, None) or getattr(streams, a.job, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown job {a.job!r}")
    spark = build_session(a.master)
    kwargs = {"as_of": a.as_of} if a.as_of and "as_of" in inspect.signature(fn).parameters else {}
    fn(spark, a.tables, **kwargs).write.mode("overwrite").parquet(a.out)


if __name__ == "__main__":
    main()
