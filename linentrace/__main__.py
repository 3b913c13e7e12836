"""Entry point for ``python -m linentrace`` and ``spark-submit``."""

from linentrace.cli import main

raise SystemExit(main())
