"""The command line runs a job and saves its result."""

from __future__ import annotations

import os

from tablelens.cli import available_jobs, main


def test_cli_lists_and_runs_jobs(spark, data_root, scratch):
    jobs = available_jobs()
    assert {"clean_films", "top_countries_by_rating", "catalogue_stream_ingest"} <= set(jobs)
    assert all(fn.__doc__ for fn in jobs.values())
    # Helpers taking other arguments are not jobs.
    assert not {"export_reports", "next_state", "group_state", "country_table"} & set(jobs)
    out = os.path.join(scratch, "out")
    main(["country_ranking", os.path.join(data_root, "sf0.001"), out, "--format", "csv"])
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["rank", "first_country", "n_films"]
