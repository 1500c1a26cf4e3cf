"""CLI entry point for ``python -m salestally`` and ``spark-submit salestally/__main__.py``."""

from salestally.cli import main

if __name__ == "__main__":
    main()
