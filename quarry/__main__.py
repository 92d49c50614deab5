"""Command line for the file jobs: ``python -m quarry <job> <folders...>``.

Run it with ``spark-submit`` on a cluster or plainly in local mode::

    python -m quarry wordcount-letters  <input_folder> <output_folder>
    python -m quarry wordcount-apostrophe <input_folder> <output_folder>
    python -m quarry movies-load <movies_csv> <table_folder>
    python -m quarry ratings-explore <ratings_csv> <movies_csv> [--user 4169]
    python -m quarry recommender <ratings_csv> <movies_csv> <output_folder>
    python -m quarry survival <training_csv> <scoring_csv> <output_folder>
    python -m quarry stream-wordcount <input_folder> <checkpoint> <snapshot> [--seconds 5]
"""

from __future__ import annotations

import argparse
import sys

from quarry.session import builder


def parse(argv: list[str]) -> argparse.Namespace:
    """Parse the job name and its folders."""
    p = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("wordcount-letters", "wordcount-apostrophe"):
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
    s = sub.add_parser("movies-load")
    s.add_argument("csv")
    s.add_argument("table")
    s = sub.add_parser("ratings-explore")
    s.add_argument("ratings_csv")
    s.add_argument("movies_csv")
    s.add_argument("--user", type=int, default=4169)
    s = sub.add_parser("recommender")
    s.add_argument("ratings_csv")
    s.add_argument("movies_csv")
    s.add_argument("output")
    s = sub.add_parser("survival")
    s.add_argument("training_csv")
    s.add_argument("scoring_csv")
    s.add_argument("output")
    s = sub.add_parser("stream-wordcount")
    s.add_argument("input")
    s.add_argument("checkpoint")
    s.add_argument("snapshot")
    s.add_argument("--seconds", type=float, default=5)
    s.add_argument("--state-partitions", type=int, default=None)
    return p.parse_args(argv)


def main(argv: list[str] | None = None, spark=None) -> int:
    """Run one job; uses ``spark`` when given, else builds a session."""
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = spark or builder(app_name=f"quarry {args.job}").getOrCreate()
    from quarry.plans import jobs

    if args.job == "wordcount-letters":
        counts = jobs.wordcount_letters_job(spark, args.input, args.output)
        print(f"{counts.count()} words written to {args.output}")
    elif args.job == "wordcount-apostrophe":
        counts = jobs.wordcount_apostrophe_job(spark, args.input, args.output)
        print(f"{counts.count()} words written to {args.output}")
    elif args.job == "movies-load":
        print(f"{jobs.movies_catalog_load(spark, args.csv, args.table).count()} movies stored in {args.table}")
    elif args.job == "ratings-explore":
        jobs.ratings_explore_job(spark, args.ratings_csv, args.movies_csv, user_id=args.user).profile.show()
    elif args.job == "recommender":
        best = jobs.recommender_csv_job(spark, args.ratings_csv, args.movies_csv, args.output)
        print(f"{best.count()} recommendations written to {args.output}")
    elif args.job == "survival":
        scored = jobs.survival_train_score_job(spark, args.training_csv, args.scoring_csv, args.output)
        print(f"{scored.count()} predictions written to {args.output}")
    elif args.job == "stream-wordcount":
        from quarry.streaming import jobs as streams

        lines = streams.read_text_stream(spark, args.input, state_partitions=args.state_partitions)
        query = streams.start_token_count(lines, args.checkpoint, args.snapshot, trigger_seconds=args.seconds)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
