"""Run a corpus report from the command line: ``python -m wattshape.llm JOB INPUT [--save-as FOLDER]``."""

from wattshape.cli import main
from wattshape.llm import jobs

JOBS = (
    jobs.report_quality,
    jobs.predict_languages,
    jobs.score_fluency,
    jobs.deduplicate_lines,
    jobs.deduplicate_passages,
    jobs.classify_near_duplicates,
    jobs.report_contamination,
    jobs.tokenize_documents,
    jobs.measure_token_files,
    jobs.archive_crawl,
)

if __name__ == "__main__":
    main(jobs=JOBS)
