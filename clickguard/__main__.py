"""CLI entry point for ``python -m clickguard`` and ``spark-submit``."""

from clickguard.cli import main

raise SystemExit(main())
