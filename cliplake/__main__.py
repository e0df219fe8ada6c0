"""CLI entry point. Run ``python -m cliplake --help``, or pass this file to spark-submit."""

from cliplake.cli import main

if __name__ == "__main__":
    main()
