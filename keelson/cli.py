"""Command line.

  python -m keelson.cli report <data_dir>
      print the quality verdict of the loaded table; exit status 1 when it fails
  python -m keelson.cli load-json <data_dir> <out_dir>
      run the JSON archive job, writing checkpoint, merged target and load status
  python -m keelson.cli load-csv <data_dir> <out_dir>
      run the CSV archive job, writing merged target, batch status and dead letters
  python -m keelson.cli produce <archives> <data_dir> <out_dir>
      load the delivered JSON archives into a new table and score it, with the programmes and
      country_names tables of data_dir; exit status 1 when the table fails the quality gate
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from keelson.plans import loads, production, quality
from keelson.session import apply_scale_settings
from keelson.sources.tables import programmes, read_table

USAGE = __doc__
#: Commands and the number of their arguments.
COMMANDS = {"report": 1, "load-json": 2, "load-csv": 2, "produce": 3}


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if not argv or COMMANDS.get(argv[0]) != len(argv) - 1:
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.getOrCreate()
    if argv[0] == "produce":
        archives, data_dir, out = argv[1:]
        known = programmes(spark, data_dir)
        production.production_run(archives, known, read_table(spark, data_dir, "country_names"), out).show(truncate=False)
        return 0 if production.passed(known, out) else 1
    apply_scale_settings(spark, argv[1])
    if argv[0] == "report":
        row = quality.quality_report(spark, argv[1]).first()
        print(f"rows={row['rows']} score={row['overall_score']:.1f} rating={row['rating']} passed={row['passed']}")
        return 0 if row["passed"] else 1
    if argv[0] == "load-json":
        n = loads.json_archive_load(spark, argv[1], root=argv[2]).count()
    else:
        n = loads.csv_archive_load(spark, argv[1], root=argv[2]).count()
    print(f"{argv[0]}: {n} rows; output under {argv[2]}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
