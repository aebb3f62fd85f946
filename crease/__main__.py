"""Run one analysis over a folder of tables and publish its result.

    python -m crease team_match_city_stats /data/league /data/results
    spark-submit --py-files crease.zip crease/__main__.py match_leaders /data/league /data/results
    python -m crease /data/league /data/results --csv batting.csv bowling.csv standings.csv
    python -m crease --list

The result is written as a new attempt under <out>/<analysis> (see
``crease.sinks``); extra ``--param name=value`` pairs are passed to the
analysis, for example ``--param season=2022``. With ``--csv``, the three
files (or folders of files) are first written as tables in a new folder under
<tables>, and the analysis reads that. Standings may be in the published
twelve-column layout. Without a name, the analysis is ``match_leaders``.
"""

import argparse
import inspect

from crease import runners


def analyses() -> dict:
    return {
        name: fn
        for name, fn in vars(runners).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == runners.__name__
    }


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="crease", description="Run a scorecard analysis on Spark.")
    parser.add_argument(
        "where", nargs="*", metavar="[ANALYSIS] TABLES OUT",
        help="analysis name (see --list; match_leaders by default), the folder holding batting_card.parquet, "
        "bowling_card.parquet, ..., and the folder to publish the result under",
    )
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the analysis")
    parser.add_argument("--csv", nargs=3, metavar=("BATTING", "BOWLING", "STANDINGS"), help="CSV files to import first")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    table = analyses()
    if args.list:
        for name in sorted(table):
            print(name)
        return
    if len(args.where) not in (2, 3):
        parser.error("give TABLES and OUT, after the analysis if it isn't match_leaders")
    analysis, tables, out = ["match_leaders", *args.where][-3:]
    if analysis not in table:
        parser.error(f"unknown analysis {analysis!r}")
    from pyspark.sql import SparkSession

    from crease.sinks import publish

    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"crease-{analysis}").getOrCreate()
    if args.csv:
        from crease.jobs import import_csv

        tables = import_csv(spark, *args.csv, tables)
        print(tables)
    df = table[analysis](spark, tables, **{k: _value(v) for k, v in params.items()})
    print(publish(df, f"{out.rstrip('/')}/{analysis}"))


if __name__ == "__main__":
    main()
