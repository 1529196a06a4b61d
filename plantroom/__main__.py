"""CLI entry point for ``python -m plantroom`` and ``spark-submit plantroom/__main__.py``."""

from plantroom.cli import main

if __name__ == "__main__":
    main()
