"""CLI entry point for `python -m orderlake`."""

from orderlake.cli import main

raise SystemExit(main())
