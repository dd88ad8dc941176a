"""Run one roadflow job over a data folder and write its result.

    python -m roadflow plans.speed.jam_summary --data /data/traffic --out /out/jam_summary
    spark-submit --py-files roadflow.zip -m roadflow plans.incidents.incident_hotspots --data ... --out ...

The job is named by its module path below `roadflow` and function; extra
`--param key=value` pairs become keyword arguments (texts; numbers are
converted when they look like numbers).
"""

from __future__ import annotations

import argparse
import importlib


def _value(text: str):
    words = {"true": True, "false": False, "none": None}
    if text.lower() in words:
        return words[text.lower()]
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module path and function below roadflow, e.g. plans.speed.jam_summary")
    parser.add_argument("--data", required=True, help="folder holding the tables")
    parser.add_argument("--out", required=True, help="where to write the result (Parquet)")
    parser.add_argument("--param", action="append", default=[], help="key=value keyword argument")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    module_path, _, func_name = args.job.rpartition(".")
    func = getattr(importlib.import_module(f"roadflow.{module_path}"), func_name)
    kwargs = dict(p.split("=", 1) for p in args.param)

    from roadflow.session import build_session
    spark = build_session(f"roadflow-{func_name}", master=args.master)
    result = func(spark, args.data, **{k: _value(v) for k, v in kwargs.items()})
    result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
