"""Entry point for `python -m sparkspread` and for spark-submit."""

from sparkspread.cli import main

if __name__ == "__main__":
    main()
