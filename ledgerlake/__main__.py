from ledgerlake.cli import main

raise SystemExit(main())
