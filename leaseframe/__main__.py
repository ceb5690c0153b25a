"""CLI entry point for `python -m leaseframe` and spark-submit."""

from leaseframe.cli import main

if __name__ == "__main__":
    main()
