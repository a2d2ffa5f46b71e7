"""Run a warehouse pipeline from the command line: ``python -m martwright --help``."""

from martwright.cli import main

main()
