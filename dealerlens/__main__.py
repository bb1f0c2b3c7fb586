"""Run one job by name: ``python -m dealerlens <job> <tables_dir> [rows]``."""

from __future__ import annotations

import sys

from dealerlens import jobs
from dealerlens.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or not hasattr(jobs, argv[0]) or argv[0].startswith("_"):
        names = sorted(n for n in dir(jobs) if not n.startswith("_")
                       and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__)
        print("usage: python -m dealerlens <job> <tables_dir> [rows]\njobs: " + ", ".join(names))
        return 2
    spark = build_session()
    df = getattr(jobs, argv[0])(spark, argv[1])
    df.show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
