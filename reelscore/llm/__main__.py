"""Command-line interface: ``python -m reelscore.llm JOB DATA_DIR [--output-dir DIR]``."""

from reelscore.cli import main
from reelscore.llm import reports

if __name__ == "__main__":
    main(modules=[reports])
