"""CLI entry point for `python -m beatbook` and `spark-submit beatbook/__main__.py`."""

from beatbook.cli import main

raise SystemExit(main())
