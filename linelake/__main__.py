"""Entry point for `python -m linelake` and spark-submit."""

from linelake.cli import main

if __name__ == "__main__":
    main()
