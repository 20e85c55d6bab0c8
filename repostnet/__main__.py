"""Entry point for ``python -m repostnet`` and for spark-submit."""

from repostnet.cli import main

main()
