"""CLI entry point for ``python -m vitalsieve`` and ``spark-submit``."""

from vitalsieve.cli import main

if __name__ == "__main__":
    main()
