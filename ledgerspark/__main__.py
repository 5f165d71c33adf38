"""Entry point for `python -m ledgerspark` and for spark-submit."""

from ledgerspark.cli import main

if __name__ == "__main__":
    main()
