"""Entry point for `python -m sitelabels JOB SOURCE [options]`."""

from sitelabels.cli import main

if __name__ == "__main__":
    main()
