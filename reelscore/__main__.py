"""Entry point for ``python -m reelscore`` and for ``spark-submit``."""

from reelscore.cli import main

if __name__ == "__main__":
    main()
