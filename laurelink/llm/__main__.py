"""Run a corpus job from the command line."""

import sys

from laurelink.cli import main
from laurelink.llm import jobs
from laurelink.plans import discover_jobs

if __name__ == "__main__":
    sys.exit(main(offered=discover_jobs(jobs)))
