"""Entry point for ``python -m launchlens`` and for spark-submit."""

from launchlens.cli import main

if __name__ == "__main__":
    main()
