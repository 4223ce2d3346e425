"""The command line of the corpus jobs: ``python -m beatbook.llm --help``."""

from beatbook import cli
from beatbook.llm import jobs
from beatbook.llm.tables import TABLES

if __name__ == "__main__":
    cli.main(jobs=cli.collect_jobs([jobs]), tables=TABLES)
