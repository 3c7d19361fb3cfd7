"""Entry point for ``python -m stallwise`` and ``spark-submit``."""

from stallwise.cli import main

raise SystemExit(main())
