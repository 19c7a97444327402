"""Command-line entry points (``python -m nearmark ...`` or spark-submit)."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from nearmark.layout import K6
from nearmark.plans import file_jobs
from nearmark.sources.extracts import read_extract_lines
from nearmark.sources.sinks import write_csv
from nearmark.streaming import survey_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="nearmark", description="Proximity flagging of equipment extracts.")
    p.add_argument("--format", default="text", choices=("text", "parquet"), help="extract storage format")
    p.add_argument("--radius", type=float, default=200.0, help="upper distance bound in metres (exclusive)")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("cross-enrich", help="flag site records against an anchor extract, write enriched CSV")
    c.add_argument("sites")
    c.add_argument("anchors")
    c.add_argument("output")

    c = sub.add_parser("cross-flags", help="one flag per seven-field key, written as CSV")
    c.add_argument("sites")
    c.add_argument("anchors")
    c.add_argument("output")

    c = sub.add_parser("self-flags", help="compare an extract with itself; flag six-field keys")
    c.add_argument("extract")
    c.add_argument("output", nargs="?", help="CSV output folder; without it the first 100 keys are printed")
    c.add_argument("--legacy", action="store_true", help="the extract has the older 38-field layout")

    c = sub.add_parser("self-hit-pairs", help="write every pair of lines in the band as site|anchor|metres text")
    c.add_argument("extract")
    c.add_argument("output")

    c = sub.add_parser("survey-flags", help="flag six-field keys near GPS survey points")
    c.add_argument("extract")
    c.add_argument("points", help="parquet table of survey points")
    c.add_argument("output")

    c = sub.add_parser("survey-stream", help="match newly arrived survey point files; append hits as parquet")
    c.add_argument("extract")
    c.add_argument("points", help="folder where survey point parquet files arrive")
    c.add_argument("output")
    c.add_argument("checkpoint", help="stream checkpoint folder (remembers the files already read)")

    c = sub.add_parser("survey-daily", help="daily hit counts per key from all hits that survey-stream has appended")
    c.add_argument("extract")
    c.add_argument("hits", help="output folder of survey-stream")
    c.add_argument("output")

    c = sub.add_parser("quarantine", help="write lines with unreadable coordinates")
    c.add_argument("output")
    c.add_argument("extracts", nargs="+", help="NAME=PATH pairs")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"nearmark {args.command}")
        # Wide record plans (37 fields joined on 7 keys) spend long in
        # constraint inference without gaining any filter from it.
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )
    if args.command == "cross-enrich":
        file_jobs.run_cross_proximity_enrich(spark, args.sites, args.anchors, args.output,
                                             args.radius, args.format)
    elif args.command == "cross-flags":
        file_jobs.run_cross_proximity_flags(spark, args.sites, args.anchors, args.output,
                                            args.radius, args.format)
    elif args.command == "self-flags":
        flags = file_jobs.self_proximity_flags(spark, args.extract, args.radius,
                                               args.legacy, args.format)
        if args.output:
            write_csv(flags, args.output)
        else:
            for row in flags.orderBy(*K6).limit(100).collect():
                print(",".join(row))
    elif args.command == "self-hit-pairs":
        file_jobs.run_hit_pairs_text_export(spark, args.extract, args.output, args.radius, args.format)
    elif args.command == "survey-flags":
        write_csv(file_jobs.survey_point_flags(spark, args.extract, args.points, args.radius, args.format), args.output)
    elif args.command == "survey-stream":
        lines = read_extract_lines(spark, args.extract, args.format)
        survey_stream.run_point_hits(spark, lines, args.points, args.output, args.checkpoint, max_m=args.radius)
    elif args.command == "survey-daily":
        with file_jobs.new_output(spark, args.output):
            sites = survey_stream.located_lines(read_extract_lines(spark, args.extract, args.format))
            survey_stream.daily_key_hits(sites, survey_stream.collected_hits(spark, args.hits)).write.parquet(args.output)
    elif args.command == "quarantine":
        extracts = dict(item.split("=", 1) for item in args.extracts)
        file_jobs.run_quarantine(spark, extracts, args.output, args.format)


if __name__ == "__main__":
    main()
