"""Entry point for ``python -m beatledger.llm`` and ``spark-submit``."""

from beatledger.cli import main
from beatledger.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
