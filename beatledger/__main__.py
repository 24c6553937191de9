"""Entry point for ``python -m beatledger`` and ``spark-submit``."""

from beatledger.cli import main

if __name__ == "__main__":
    main()
