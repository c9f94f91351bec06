"""CLI entry point for ``python -m billsentry`` and spark-submit."""

from billsentry.cli import main

if __name__ == "__main__":
    main()
