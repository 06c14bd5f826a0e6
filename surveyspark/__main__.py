"""Run a surveyspark job from the command line or ``spark-submit``.

    python -m surveyspark reports --data /tables --out /shared/reports
    spark-submit --py-files surveyspark.zip surveyspark/__main__.py reports --data /tables --out /shared/reports
    python -m surveyspark intake --data /tables --out /shared/store
    python -m surveyspark train --data /tables --out /shared/training
    python -m surveyspark end-to-end --data /tables --out /shared/run
    python -m surveyspark query clean_survey --data /tables --out /shared/clean

``--data`` is the folder holding the landed tables (``<name>.parquet``);
``--out`` is where results are written.  The session comes from the
environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from surveyspark.plans import (
    cleaning,
    corrections,
    intake,
    jobs,
    learning,
    population,
    reports,
    storage,
)

# Queries a user can run by name with ``query``; each takes (spark, data_dir).
NAMED_QUERIES = {
    "clean_survey": cleaning.clean_survey,
    "clean_survey_strict": cleaning.clean_survey_strict,
    "dedupe_responses": cleaning.dedupe_responses,
    "code_frequency_profile": cleaning.code_frequency_profile,
    "code_domain_violations": cleaning.code_domain_violations,
    "load_accounting_by_file": cleaning.load_accounting_by_file,
    "prevalence_by_state": population.prevalence_by_state,
    "weighted_prevalence_by_state": population.weighted_prevalence_by_state,
    "prevalence_by_region": population.prevalence_by_region,
    "age_standardized_prevalence_by_state": population.age_standardized_prevalence_by_state,
    "prevalence_rollup": reports.prevalence_rollup,
    "risk_factor_odds_ratios": reports.risk_factor_odds_ratios,
    "read_csv_extracts": intake.read_csv_extracts,
    "scan_store": storage.scan_store,
    "corrections_upsert": corrections.corrections_upsert,
    "respondent_history": corrections.respondent_history,
    "assemble_features": learning.assemble_features,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="surveyspark", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("reports", "intake", "train", "end-to-end"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(NAMED_QUERIES))
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"surveyspark-{args.command}").getOrCreate()
    if args.command == "reports":
        jobs.survey_reports_job(spark, args.data, args.out).show(truncate=False)
    elif args.command == "intake":
        files, lines = intake.bucket(spark, args.data)
        run_id = intake.ingest_extracts(files, lines, args.out)
        print(f"stored run {run_id} in {args.out}")
    elif args.command == "train":
        _, result = learning.train_diabetes_classifier_job(spark, args.data, args.out)
        result.show(truncate=False)
    elif args.command == "end-to-end":
        jobs.survey_end_to_end(spark, args.data, args.out).show(truncate=False)
    else:
        df = NAMED_QUERIES[args.name](spark, args.data)
        df.write.format(args.format).mode("overwrite").save(os.path.join(args.out, args.name))
        print(f"wrote {args.name} to {os.path.join(args.out, args.name)}")


if __name__ == "__main__":
    main()
