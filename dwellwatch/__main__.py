"""Run one job over a table folder: ``python -m dwellwatch <job> <folder> [name=value ...]``.

``rows=N`` prints the first N result rows (default 20).  Other names are
arguments of the job, with values in JSON or as plain text, for example
``as_of=2026-03-31``, ``active=false`` or ``facets={"status": ["..."]}``.
Reports age parcels to today unless ``as_of`` says otherwise.  Jobs are the public
functions of ``dwellwatch.jobs``; ``python -m dwellwatch list`` names them.
"""

from __future__ import annotations

import datetime as dt
import inspect
import json
import sys

from dwellwatch import jobs
from dwellwatch.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def job_arguments(job, words: list[str]) -> dict:
    """Keyword arguments of a job from ``name=value`` words."""
    known = list(inspect.signature(job).parameters)[2:]
    values = {"as_of": dt.date.today()} if "as_of" in known else {}
    for word in words:
        name, found, text = word.partition("=")
        if not found or name not in known:
            raise SystemExit(f"{word}: expected name=value with a name out of {known}")
        try:
            values[name] = json.loads(text)
        except ValueError:
            values[name] = text
    return values


def main(argv: list[str]) -> int:
    if len(argv) >= 1 and argv[0] == "list":
        print("\n".join(job_names()))
        return 0
    if len(argv) < 2 or argv[0] not in job_names():
        print(__doc__)
        return 2
    name, folder = argv[0], argv[1]
    rows = [int(w.removeprefix("rows=")) for w in argv[2:] if w.startswith("rows=")]
    job = getattr(jobs, name)
    arguments = job_arguments(job, [w for w in argv[2:] if not w.startswith("rows=")])
    job(build_session(), folder, **arguments).show(rows[-1] if rows else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
