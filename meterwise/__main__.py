from meterwise.cli import main

raise SystemExit(main())
