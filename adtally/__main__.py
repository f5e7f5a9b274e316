"""Entry point for `python -m adtally` and `spark-submit`."""

from adtally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
