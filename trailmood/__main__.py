"""Entry point for ``python -m trailmood`` and spark-submit."""

from trailmood.cli import main

if __name__ == "__main__":
    main()
