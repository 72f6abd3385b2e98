"""Command-line interface: ``python -m statmill.llm REPORT DATA_DIR [options]``."""

import sys

from statmill.cli import main
from statmill.llm import queries

REPORTS = [
    queries.repeated_lines,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.packed_documents,
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.benchmark_overlap,
    queries.near_duplicate_groups,
    queries.personal_data,
    queries.formatted_chats,
]

if __name__ == "__main__":
    sys.exit(main({report.__name__: report for report in REPORTS}))
