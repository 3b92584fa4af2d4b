"""Entry point for ``python -m turnout``."""

from turnout.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
