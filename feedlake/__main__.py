"""Entry point for `python -m feedlake` and `spark-submit feedlake/__main__.py`."""

from feedlake.cli import main

if __name__ == "__main__":
    main()
