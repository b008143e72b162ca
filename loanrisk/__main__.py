"""Run the customer job: ``spark-submit ... loanrisk --input FOLDER --output TABLE``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loanrisk.plans import jobs


def main(arguments: Sequence[str] | None = None) -> jobs.LineCounts:
    parser = argparse.ArgumentParser(prog="loanrisk", description="Score landed loans and replace the customer table.")
    parser.add_argument("--input", required=True, help="folder of landed CSV files, or a lines table")
    parser.add_argument("--input-format", choices=["text", "lines"], default="text")
    parser.add_argument("--output", required=True, help="customer table, as database.table")
    parser.add_argument("--rejects", help="table of rejected lines; by default the output's name with _rejects")
    parser.add_argument("--location-root", help="folder that holds the tables")
    chosen = parser.parse_args(arguments)
    counts = jobs.run_customer_table_job(
        SparkSession.builder.getOrCreate(),
        chosen.input,
        chosen.output,
        chosen.rejects or f"{chosen.output}_rejects",
        input_format=chosen.input_format,
        location_root=chosen.location_root,
    )
    print(counts)
    return counts


if __name__ == "__main__":
    main()
