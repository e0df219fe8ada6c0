"""Run ``python -m cliplake.llm --help``, or pass this file to spark-submit."""

from cliplake.llm.cli import main

if __name__ == "__main__":
    main()
