"""CLI entry point. Run `python -m reelstats`, or pass this file to spark-submit."""

from reelstats.cli import main

if __name__ == "__main__":
    main()
