"""CLI entry point for `python -m cdcmart` and `spark-submit`."""

from cdcmart.cli import main

if __name__ == "__main__":
    main()
