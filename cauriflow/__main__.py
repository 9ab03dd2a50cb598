"""CLI entry point for `python -m cauriflow` and `spark-submit`."""

from cauriflow.cli import main

if __name__ == "__main__":
    main()
