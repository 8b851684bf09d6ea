"""Command-line entry point.

    python -m fundlens flagship --companies companies.txt --investments rounds.csv \\
        --mapping mapping.csv --output out/ [--preset default]
    python -m fundlens job top_countries --data-dir /data/funding --output out/

Spark's web UI stays off unless ``--ui`` is given before the command.

``flagship`` reads the raw delimited files; ``job`` runs any job of
:mod:`fundlens.plans.jobs` over a folder of Parquet copies. Results are
written as CSV with a header (one file for the bounded flagship result,
one folder of part files otherwise), replacing earlier output.
"""

from __future__ import annotations

import argparse
import inspect

from fundlens.options import PRESETS


def _job_names() -> list[str]:
    from fundlens.plans import jobs

    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
        and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundlens", description="Start-up funding analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    fl = sub.add_parser("flagship", help="leading countries, sectors and companies from the raw files")
    fl.add_argument("--companies", required=True)
    fl.add_argument("--investments", required=True)
    fl.add_argument("--mapping", required=True)
    fl.add_argument("--output", required=True)
    fl.add_argument("--preset", default="default", choices=sorted(PRESETS))

    jb = sub.add_parser("job", help="run one job over a folder of Parquet copies")
    jb.add_argument("name", choices=_job_names())
    jb.add_argument("--data-dir", required=True)
    jb.add_argument("--output", required=True)

    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from fundlens.sources.delimited import write_csv

    spark = (
        SparkSession.builder.appName(f"fundlens-{args.command}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    if args.command == "flagship":
        from fundlens.plans import files

        result = files.investable_companies(
            spark, args.companies, args.investments, args.mapping, PRESETS[args.preset]
        )
        write_csv(result, args.output, single_file=True)
    else:
        from fundlens.plans import jobs

        result = getattr(jobs, args.name)(spark, args.data_dir)
        complex_cols = [f.name for f in result.schema.fields if f.dataType.typeName() in ("array", "struct", "map")]
        if complex_cols:
            from pyspark.sql import functions as F

            result = result.withColumns({c: F.to_json(c) for c in complex_cols})
        write_csv(result, args.output)


if __name__ == "__main__":
    main()
