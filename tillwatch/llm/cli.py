"""Apply one corpus operator to a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillwatch.llm import jobs
from tillwatch.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.line_frequency,
        jobs.simhash_groups,
        jobs.benchmark_leaks,
        jobs.trigram_scores,
        jobs.main_texts,
        jobs.chat_examples,
        jobs.packed_pieces,
        jobs.licence_scan,
        jobs.personal_data,
        jobs.toxicity_scores,
        jobs.benchmark_search,
        jobs.repeated_lines,
        jobs.embedding_clusters,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillwatch.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:20}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--input", required=True, help="the folder with the tables")
    parser.add_argument(
        "--result", help="a new folder for the result; otherwise its top is shown"
    )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(), args.input)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
