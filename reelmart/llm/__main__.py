"""`python -m reelmart.llm JOB SOURCE_DIR` runs a corpus job."""

from reelmart.catalog import get_module_jobs
from reelmart.cli import main
from reelmart.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
