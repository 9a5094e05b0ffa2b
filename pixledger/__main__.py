"""Run one job from the command line and store its result.

    spark-submit --py-files pixledger.zip pixledger/__main__.py top_merchants \\
        /data/pix /out/top --param year=2024 --param month=6

or ``python -m pixledger top_merchants ...`` with a local session. Parameters are passed to
the job as keyword arguments; dates are written yyyy-mm-dd, numbers as
digits and statuses as a comma-separated list. The result is written as Parquet (or CSV with ``--format csv``).
"""

from __future__ import annotations

import argparse
import datetime as dt
from decimal import Decimal, InvalidOperation

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger import jobs


def _value(text: str):
    for parse in (int, dt.date.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            pass
    try:
        return Decimal(text) if any(ch.isdigit() for ch in text) and "." in text else text
    except InvalidOperation:
        return text


def parse_params(params: dict[str, str]) -> dict:
    """Typed job parameters; ``statuses`` takes a comma-separated list."""
    parsed = {k: _value(v) for k, v in params.items()}
    if "statuses" in params:
        parsed["statuses"] = tuple(params["statuses"].split(","))
    return parsed


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pixledger", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding the source tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"pixledger-{args.job}").getOrCreate()
    result = getattr(jobs, f"{args.job}_job")(spark, args.source_dir, **parse_params(params))
    if args.format == "csv":
        # CSV holds no nested values: arrays, maps and structs become JSON text.
        nested = (T.ArrayType, T.MapType, T.StructType)
        result = result.select(*[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, nested)
                                 else F.col(f.name) for f in result.schema.fields])
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
