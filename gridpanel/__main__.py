"""Entry point for ``python -m gridpanel`` and ``spark-submit``."""

from gridpanel.cli import main

if __name__ == "__main__":
    main()
